"""Structured Streaming jobs that update results as snapshots, batches and calls arrive."""
