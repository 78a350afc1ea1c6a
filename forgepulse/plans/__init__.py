"""Schedulable jobs: loads, backfills, SQL models and the daily pipeline."""
