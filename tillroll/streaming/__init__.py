"""Structured Streaming versions of the log jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off. Sinks are idempotent per micro-batch: a batch
writes only into a folder named after its batch id, replacing it, so a
batch replayed after a failure rewrites the same rows instead of adding
them twice.
"""
