"""Payment analytics on Spark: revenue, users, compliance, experiments and reports.

Operators take and return DataFrames. ``streaming`` and every package under ``operators`` also have a
``queries`` module whose functions take a session and a data directory and run one job end to end.
"""

__version__ = "0.1.0"
