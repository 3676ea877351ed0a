"""Structured Streaming jobs that incrementally update warehouse tables.

Extracts can arrive months late and must still be included, so no job uses a watermark. Each
micro-batch is idempotent and ends in one warehouse commit, so results do not depend on batch
boundaries, arrival order or restarts.

Each job module has a `start` function that takes a streaming DataFrame, and a function taking
`(spark, folder)` that processes all available data in `folder` and returns the stored result.
"""
