"""I/O for input tables, dump directories, scratch space and the table store."""
