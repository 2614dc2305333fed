"""Graph algorithms implemented as iterative joins over distinct (`source`, `target`) edges without self-loops.

Each algorithm runs Spark jobs eagerly, checkpoints its state to shared storage after every iteration, and iterates
until the result is exact. Where safe, pointer jumping reuses earlier iterations so that long chains converge
quickly. Neighbours are only aggregated or joined, never collected into a single row or window partition,
so Spark can apply partial aggregation and skew handling to high-degree nodes (hubs).
"""
