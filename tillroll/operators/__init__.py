"""Reusable DataFrame operators the jobs are composed from."""
