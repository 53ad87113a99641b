"""Batch jobs that download a release and load it into the raw, bronze, silver and vault layers."""
