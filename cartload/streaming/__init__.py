"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*_stream`` function takes streaming DataFrames from any source and a ``Store``, and
returns the running query. No job uses a watermark, so late-arriving data is never dropped.
"""
