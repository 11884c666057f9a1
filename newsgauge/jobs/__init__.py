"""Batch jobs that collect posts and create or update stored tables."""
