"""Micro-batch ingest of the keyed topic with Structured Streaming (``foreachBatch``)."""
