"""Composed jobs: normalised inputs, the posture chain, queries and the daily run."""
