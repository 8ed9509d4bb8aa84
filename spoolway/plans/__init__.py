"""Predefined pipelines over a *data folder*: the Parquet tables that record a file flow (see ``schemas``).

Every plan takes a SparkSession and the data folder and returns a DataFrame. Plans that write files also take
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Both stores are recorded
as snapshots; plans that read files restore the ones they need as real files for the duration of the run.

If a plan's result can be expressed in SQL, ``sql/<plan>.sql`` contains the equivalent DuckDB query.
"""
