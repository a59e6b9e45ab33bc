"""I/O for downloaded files, the CSV landing area, stored tables and the search service."""
