"""Structured Streaming jobs: incremental versions of the batch jobs with checkpointed progress
and state, writing through idempotent per-batch upserts."""
