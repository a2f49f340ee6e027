"""Structured Streaming jobs that incrementally update stored tables as files arrive in an input table.

Each job processes all new files in micro-batches of ``files_per_batch`` and returns its table. When restarted with
the same ``output_dir``, it resumes from its checkpoint. With ``poll_seconds``, it keeps running and polls for new
files at that interval. The catalog is reloaded for each batch, and pixels that arrive before their image is
catalogued are quarantined. Changing the zones or thresholds requires a new ``output_dir``.

No job uses a watermark, because imagery can arrive months late and must still be included. State that grows with the
pixel count is kept in partitioned tables instead of the state store, and a batch reads only the partitions it needs.
"""
