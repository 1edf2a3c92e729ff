"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks, because late data must never be dropped. Each stores its output and
checkpoint in one folder, and resumes without data loss or duplicates when restarted on that folder.
"""
