"""Graph analytics on confirmed payments, with addresses as nodes.

The iterative jobs checkpoint as they run, so losing an executor requires recomputing only one step. Their joins use
``LookupJoiner``, which handles skew by distributing the edges of a high-degree node across many tasks.
"""
