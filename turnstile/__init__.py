"""Validate visit events against opening hours, on tables and on streams.

The package splits into column expressions (``functions``), readers and
writers of tables, topics and landing folders (``sources``), DataFrame
operators (``operators``), Structured Streaming jobs (``streaming``) and
ready-made jobs over a folder of tables (``plans``).
"""
