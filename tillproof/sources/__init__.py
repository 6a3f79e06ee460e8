"""Readers and writers: input tables, databases, stored tables, run logs and scratch space."""
