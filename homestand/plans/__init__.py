"""Batch pipelines composed of sources, operators and models."""
