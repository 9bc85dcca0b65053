"""Workforce analytics on employee salaries and badge punches."""
