"""I/O for files, catalog tables, scratch storage and the web directory."""
