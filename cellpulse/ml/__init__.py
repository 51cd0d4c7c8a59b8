"""Spark ML jobs: congestion classifier and DL load forecaster."""
