"""Column expressions shared by batch and streaming jobs.

Columns are immutable, and building one takes many calls into the JVM, so the common ones are
cached.
"""
