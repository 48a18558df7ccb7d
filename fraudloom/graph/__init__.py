"""Graph algorithms on edge tables with the columns `node` and `neighbour`.

Each iteration uses joins and map-side partial aggregation, so no task holds all neighbours of a high-degree node.
Iterations are checkpointed to shared storage, so losing an executor recomputes at most part of one iteration.
"""
