"""Structured Streaming jobs: JSON reading ingest, tower CSV curation and
live sliding-window features. The decoding transforms are plain DataFrame
functions, so the same code runs on a static table for backfills and tests.
"""
