"""Test suite for rxmill."""
