"""Payment monitoring on Spark.

Reads a topic of JSON payment messages, a ledger keyed by transaction id, a series
of recent totals and the API's raw requests, and computes the ledger, totals and
alerts as Spark DataFrames. Every transform is a plain function from DataFrames to a
DataFrame, shared by batch jobs and Structured Streaming queries.
"""
