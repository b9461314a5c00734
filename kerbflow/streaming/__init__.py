"""Structured Streaming jobs.

Polls can arrive days late and must still be counted, so no job uses a watermark. Hourly counts are
small enough for Spark's state store. State that grows with fleet size is kept in date-partitioned
tables instead. Each batch is written under its own load ID, so replays are idempotent, and only the
partitions affected by a batch are read or rewritten.
"""
