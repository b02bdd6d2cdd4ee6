"""Ingest, validate and report on distributor invoice feeds with Spark."""

__version__ = "0.1.0"
