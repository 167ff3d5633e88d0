"""Structured Streaming jobs: order-fact upserts, running city revenue, and review labelling as data arrives.

Every job uses ``foreachBatch`` or a stateful aggregation with a checkpoint, so a
restarted query resumes from its saved progress, and every batch write is
idempotent: replaying a micro-batch after a failure yields the same table.
"""
