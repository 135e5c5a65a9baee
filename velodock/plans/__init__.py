"""Composed pipelines: the mart build, ingestion runs and the replay jobs."""
