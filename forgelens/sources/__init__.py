"""I/O for input tables, page files, the REST API and stored tables."""
