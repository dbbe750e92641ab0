"""Restartable Structured Streaming jobs.

Each job reads a landing folder with the file source, one or more files per
micro-batch, and writes through ``foreachBatch``.  The checkpoint's commit log
makes a restart resume after the last committed batch.  The chunked load writes a
``batch_id`` partition per batch, which a replay overwrites.  Scores and summaries
are merged into keyed tables, which skip a batch that they hold already.
"""
