"""The patient and provider feed: full extracts that arrive as CSV files, one delivery per date."""
