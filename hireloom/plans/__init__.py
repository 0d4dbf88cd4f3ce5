"""Batch pipelines that read stored inputs, chain operators and write the results."""
