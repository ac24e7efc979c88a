"""Data quality: validation rules, the rule runner, failing-row reports and source table profiling."""
