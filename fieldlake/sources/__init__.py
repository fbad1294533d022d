"""Readers for the landing tables and the documents they contain.

All document readers take a DataFrame with one document per row, preserve its other columns, and
return one row per record. A document that yields no records still produces one row, with the reason
in ``fault``, so a single pass feeds both the load and its quarantine.
"""
