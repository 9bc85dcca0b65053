"""Oncology pharmacy claims: file ingestion, therapy histories and brand reports."""
