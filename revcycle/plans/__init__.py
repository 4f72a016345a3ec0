"""Composed jobs: the full build, incremental refreshes and the daily run."""
