"""Incremental loads that update stored tables batch by batch, writing only what each batch changes.

The streaming jobs apply the same merges to each micro-batch.
"""
