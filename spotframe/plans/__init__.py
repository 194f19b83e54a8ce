"""Whole jobs: ingest pipelines and one runnable job per analysis over a tables folder."""
