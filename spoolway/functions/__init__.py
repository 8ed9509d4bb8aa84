"""Column expressions for paths, name templates, record formats and copy messages."""
