"""Continuous ingestion and cleansing of deliveries with Structured Streaming."""
