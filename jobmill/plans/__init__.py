"""Batch jobs: each reads an input folder, publishes its outputs and returns its result."""
