"""A/B testing: plan, score and validate any number of experiments in a single job.

A single aggregation reduces the rows to per-arm counts and moments, and the statistics are a projection over
those aggregates. An experiment with insufficient data gets null statistics and a HOLD recommendation instead of
failing the job.
"""
