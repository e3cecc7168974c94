"""Structured Streaming jobs: live scoring and continuously updated monitoring.

Every query keeps its progress and state in a checkpoint folder and writes each
micro-batch idempotently (a re-run of the same batch id replaces its own
output), so a stop and restart neither loses nor repeats rows.
"""
