"""Restartable Structured Streaming versions of the scan, rolling write and copy jobs."""
