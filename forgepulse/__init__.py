"""Ingest, load, validate and analyse the event feed of a code-hosting site with PySpark."""
