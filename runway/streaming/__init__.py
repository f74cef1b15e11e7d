"""Structured Streaming jobs over the departure feed and the scoring requests.

Every query checkpoints its source offsets and state, so a stop and restart
neither loses nor repeats input; sinks are exactly-once (the Parquet file sink
commits through its metadata log; epoch-versioned folders are written
idempotently by batch id).
"""
