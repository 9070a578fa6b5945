"""Sales analytics on Spark: load sales snapshots, clean them, keep a clean
table and publish monthly revenue reports, as batch or streaming jobs."""

__version__ = "0.1.0"
