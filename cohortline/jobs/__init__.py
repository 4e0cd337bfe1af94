"""Batch jobs: each reads its input, writes its output and produces a run report."""
