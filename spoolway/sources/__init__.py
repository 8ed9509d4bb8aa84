"""Data sources: tables, directory listings and file contents."""
