"""Batch jobs: each takes its inputs, settings and an output folder."""
