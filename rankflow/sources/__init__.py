"""I/O for input tables, CSV and text files, scratch storage and tables persisted between runs."""
