"""Outputs: text folders, hourly-bucketed part files and relational tables."""
