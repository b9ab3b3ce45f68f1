"""Structured Streaming: message parsing and quarantine, exactly-once
deduplication into a stored table, event-time windows, running counters, a
recent-rows buffer, per-card state and streaming scoring into the log."""
