"""Structured Streaming jobs of the pipeline."""
