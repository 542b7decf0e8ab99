"""Structured Streaming jobs that incrementally update stored tables.

Games and correction notices can arrive months late and must not be dropped, so no watermark could safely expire
a key. Jobs therefore keep per-game and per-token state in their Parquet tables instead of the state store.
"""
