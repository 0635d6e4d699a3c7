"""Batch jobs: each reads a workspace's inputs, chains operators and writes its tables."""
