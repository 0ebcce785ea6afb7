"""Reusable DataFrame patterns that preserve parallelism under key skew."""
