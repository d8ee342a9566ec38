"""Structured Streaming jobs over the log tables.

Each job reads the three log tables as file streams with the declared schema,
keeps its progress in a checkpoint folder, and writes to a sink that is exactly
once on restart: the Parquet file sink (its commit log) or ``foreachBatch`` writes
keyed by the batch id, which a replayed batch overwrites with the same rows.
"""
