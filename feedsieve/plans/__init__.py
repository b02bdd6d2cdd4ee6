"""Idempotent batch jobs, each of which reads its inputs and writes its output tables."""
