"""Structured Streaming jobs: file sources with declared schemas, event-time
watermarks, per-key state released in event-time order, and exactly-once sinks
(file sinks with checkpoints, or idempotent ``foreachBatch`` writes)."""
