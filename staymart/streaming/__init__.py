"""Structured Streaming versions of the feed jobs.

Every stream reads files as they land, keeps its progress in a checkpoint folder,
and writes through ``foreachBatch`` into tables that are replaced atomically per
batch. A batch replayed after a restart writes the same result again, so a restart
neither loses nor repeats input.
"""
