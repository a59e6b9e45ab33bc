"""Models trained on sales data: price factors, predictions, forecasts and market segments."""
