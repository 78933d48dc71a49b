"""Ready-made jobs: each takes a session and a folder of ``<table>.parquet``
files and returns the job's result as a DataFrame."""
