"""Generic DataFrame operators: keep-last dedupe, keyed upsert on versioned
Parquet tables, the month spine, per-key time-series windows, exact substring
matching and data-quality aggregates."""
