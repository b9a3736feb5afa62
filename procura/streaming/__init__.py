"""Structured Streaming jobs over landing folders of order files and change-feed files.

Every job keeps its progress in a checkpoint folder, so stopping it and
starting it again with the same folders resumes where it stopped: files
already processed are not read again and a batch cut short is replayed with
the same data.  Sinks are either Spark's file sink (exactly once through its
own log) or ``foreachBatch`` writers that name their output after the batch
id, so a replayed batch rewrites the same files.
"""
