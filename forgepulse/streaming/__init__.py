"""Structured Streaming jobs that incrementally update tables as events arrive.

Events arrive days late, and a few are dated decades in the future. One future-dated event would
advance a watermark past all subsequent data, so no job uses watermarks: every event is processed,
and results do not depend on batch boundaries or arrival order.

Each job starts and returns its query. By default the query stops after processing all available
data. If `every` is set to a trigger interval, such as "5 minutes", it keeps running. In both modes
it resumes from its checkpoint.
"""
