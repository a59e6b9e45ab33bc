"""DataFrame transformations that build the staging views, marts and analysis table."""
