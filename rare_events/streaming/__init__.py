"""Structured Streaming ingestion and scoring of transactions."""
