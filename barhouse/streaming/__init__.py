"""Structured Streaming jobs that update tables as responses, files and bars arrive.

Arbitrarily late data must be processed, so a watermark cannot bound the state store. State is kept
in warehouse tables instead. These are partitioned by run date, or by year and symbol bucket, so each
micro-batch reads and rewrites only the affected partitions.
"""
