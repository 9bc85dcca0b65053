"""Generic DataFrame operators, independent of the claims and sales domains.

Every operator stays exact and parallel under heavy key skew.
"""
