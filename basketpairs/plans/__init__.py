"""Whole jobs: read, compute, write, with reruns and incremental merges."""
