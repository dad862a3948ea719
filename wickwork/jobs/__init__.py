"""Batch jobs that write tables and reports. Each is safe to retry after a failure."""
