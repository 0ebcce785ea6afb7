"""Batch jobs, grouped by domain. A ``.sql`` file next to a job is the reference query used to test its output."""
