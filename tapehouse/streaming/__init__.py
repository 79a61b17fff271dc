"""Structured Streaming jobs.

Each job is a ``StreamJob`` that owns a directory containing its tables and checkpoint. It can be
stopped at any time and restarted from the same directory without losing or duplicating rows.
"""
