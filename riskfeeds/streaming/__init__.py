"""Structured Streaming jobs over the event source and the landing table.

Each job reads a folder (or file) of Parquet as a stream, checkpoints its progress,
and writes to a sink that stays exactly-once across restarts: the Parquet file sink
(whose commit log readers honour) or a ``foreachBatch`` writer that replaces one
folder per micro-batch id, so a replayed batch overwrites its own output.
"""
