"""Structured Streaming jobs that incrementally update tables as files and messages arrive.

Each job keeps its checkpoint and tables in its own folder, and resumes from there after a restart without data loss
or duplicates. No job uses a watermark, since late messages must never be dropped. Without an ``interval`` a job
processes the available data and stops, which suits a scheduler; with one, such as ``"5 minutes"``, it keeps running.
"""
