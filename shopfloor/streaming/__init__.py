"""Structured Streaming jobs over the landing feeds.

Feeds arrive as Parquet files in landing folders. Each stream reads its folder with a
file source (new files in arrival order), and applies the batch load rules to every
micro-batch through ``foreachBatch``. A micro-batch becomes one load of the target,
named after its epoch; a replayed epoch that was already committed is skipped, and a
half-written one stays invisible, so a restart from the checkpoint neither loses nor
repeats lines.
"""
