"""Structured Streaming queries: the consumer, the alert streams and the API publisher."""
