"""Structured Streaming jobs: click counters, clean clicks and word counts.

Every job does its per-batch work in ``foreachBatch`` and writes each batch
so that a replay of the same batch id replaces, or is skipped by, what the
first attempt wrote.  Together with the query checkpoint this gives
exactly-once results across restarts.
"""
