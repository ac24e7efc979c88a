"""Structured Streaming jobs that incrementally update facts, marts and data quality metrics as files arrive."""
