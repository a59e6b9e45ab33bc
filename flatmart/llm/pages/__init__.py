"""Main text extraction from web pages, using boosted-tree node scores decoded over the DOM."""
