"""Tables updated incrementally by Structured Streaming or scheduled batch jobs.

Payments can arrive weeks late and must still be counted, so these jobs do not use watermarks. Aggregates keyed by
date, window or experiment use Spark's state store. Jobs keyed by transaction use their own output table as state.
"""
