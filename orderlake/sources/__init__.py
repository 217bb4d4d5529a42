"""Ingestion of the shop's API responses into Spark: fetching, landing, decoding and auditing."""
