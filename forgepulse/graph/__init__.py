"""Graph algorithms for the user-repository network and fork lineage.

Iterative jobs truncate their lineage by checkpointing to shared storage, so losing an executor
recomputes at most one step.
"""
