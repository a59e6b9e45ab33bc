"""Dashboard views and market analyses over the marts and the analysis table."""
