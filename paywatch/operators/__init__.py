"""Batch transforms over the topic, the ledger, the summary series and the API requests."""
