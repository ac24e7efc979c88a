"""Run governance: run logging, runs gated by validation rules, and run history metrics."""
