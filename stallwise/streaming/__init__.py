"""Structured Streaming versions of the import and merge jobs, using folders as sources.

Each job checkpoints to its own folder and can be stopped and restarted. Writes are idempotent,
so a micro-batch that Spark replays after a restart has no further effect.
"""
