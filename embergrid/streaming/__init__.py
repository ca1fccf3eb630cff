"""Structured Streaming jobs whose results are independent of input order and micro-batch boundaries."""
