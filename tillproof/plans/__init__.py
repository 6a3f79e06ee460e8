"""Batch jobs that compose operators and write their output."""
