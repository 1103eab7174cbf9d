"""Incremental jobs over receipt and payment feeds with Structured Streaming."""
