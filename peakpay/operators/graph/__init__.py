"""Graph operators. Nodes are 64-bit ids in a ``node`` column; edges (links) run from ``source`` to ``target``.

Each node pair has at most one edge. Inputs are scanned several times, so they should be materialized.
"""
