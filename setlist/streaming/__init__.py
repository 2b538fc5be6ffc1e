"""Incremental versions of the landing and cleaning jobs (Structured Streaming).

Every stream writes through Spark's file sink, whose metadata log makes
output exactly-once across restarts when the same checkpoint is reused.
Tables that are "kept current" (profiles, clean tracks, status counts) are
read as the latest row per key of such an exactly-once log.
"""
