"""Batch jobs: each reads the input tables, applies operators and writes under an output folder."""
