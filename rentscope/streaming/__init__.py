"""Incremental jobs built on Structured Streaming.

Each job processes new input files, updates its tables under ``output_dir`` and returns the current
result. Rerun it with the same ``output_dir`` to resume from its checkpoint. No job uses a
watermark, because corrections and duplicates can arrive months late and must all be handled.

By default, all pending files form one micro-batch, so a backlog updates the tables only once. Set
``files_per_batch`` to split it into smaller batches and reduce reprocessing after an interruption.
"""
