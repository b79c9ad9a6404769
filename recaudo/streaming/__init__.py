"""Incremental jobs on Structured Streaming.

Each job reads deliveries (Parquet files dropped in a folder) as a stream with
a declared schema.  Merges go into stored tables, of which a micro-batch rewrites
only the buckets it touches; the snapshot refresh writes every micro-batch into a
partition named by its batch id.  A batch that runs again after a failure counts
once, and the checkpoint records which batches are done, so a restart neither
loses nor repeats work.
"""
