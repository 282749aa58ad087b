"""Structured Streaming versions of the importer monitor, the feed loader, the provider
event table and the late-action alerts.

Every sink writes a micro-batch to its own ``batch_id=N`` folder with overwrite, so a
batch replayed after a failure replaces its earlier attempt; together with the stream
checkpoint this makes each job exactly-once and restartable.
"""
