"""Algorithms on a bipartite graph of members and the groups they belong to.

Each takes ``links``, an edge list of distinct ``member`` and ``group`` pairs. Messages pass from members
to groups and back, so cost scales with the number of links rather than the member pairs in a group.
Intermediate results are written to the shared scratch directory, so they survive executor loss.
"""
