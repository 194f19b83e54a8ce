"""Continuous jobs: raw records and fetch-log rows read as file streams.

Each job keeps its progress in a checkpoint folder and merges every
micro-batch idempotently, so stopping and restarting at any point (or
replaying a batch after a failure) gives the same final tables.
"""
