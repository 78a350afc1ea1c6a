"""Data quality tests, audits and profiling for the lake and the warehouse."""
