"""Structured Streaming jobs over the order-capture and target-system feeds."""
