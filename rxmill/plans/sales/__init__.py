"""Prescription sales pipeline, from ingestion to market share, rankings and targeting."""
