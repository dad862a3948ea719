"""Load, upsert, validate and chart one-minute market bars with Apache Spark."""
