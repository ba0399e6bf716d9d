"""Batch jobs that load, repair and publish data."""
