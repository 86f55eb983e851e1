"""Structured Streaming jobs that update results incrementally as source rows arrive.

Rows can arrive weeks late and must still be counted, so no job uses a watermark. Count aggregates are small and are
written in full on every batch. Per-record and per-participant state would grow unbounded in Spark's state store, so
it is persisted in tables to which each batch appends only its changes.
"""
