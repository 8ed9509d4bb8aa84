"""End-to-end batch jobs that take DataFrames, stores and an output folder, and write files and logs."""
