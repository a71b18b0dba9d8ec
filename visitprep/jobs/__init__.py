"""Batch jobs that read from input paths and write to output paths.

Each job publishes a new version of its output directory (see :mod:`visitprep.sources.versions`), so a rerun
replaces the previous output atomically and an interrupted run leaves it unchanged.
"""

QUARANTINE_DIR = "quarantine"
