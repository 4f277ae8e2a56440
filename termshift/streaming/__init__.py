"""Structured Streaming jobs that update tables incrementally as rows arrive.

A stream is called as ``stream(spark, data_dir, feed_dir=..., out_dir=...)``. It processes, in
micro-batches, the table stored in ``data_dir`` and the Parquet files that have since arrived in
``<feed_dir>/<table>/`` (by default under ``<out_dir>/feed``), then stops and returns its result.
Calling it again with the same folders resumes from where it stopped or crashed.

Each call processes its backlog in roughly ``batches`` micro-batches regardless of size, so the work
scales linearly with the backlog. More batches publish sooner and lose less progress in a crash.

No stream sets a watermark, because late-arriving billing rows must never be dropped.
"""
