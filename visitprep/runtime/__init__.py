"""Spark sessions, shared scratch space, size limits and concurrent execution of independent jobs."""
