"""Structured Streaming jobs over feeds landing as files.

Each job reads raw feed lines with :func:`read_landing`, keeps its progress
in a checkpoint folder (restart resumes where it stopped) and writes either
an append-only Parquet table or a :class:`~tripflow.streaming.tables.VersionedTable`
that ``foreachBatch`` upserts once per micro-batch.
"""
