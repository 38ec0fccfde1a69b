"""Readers that load tables, landed files, archives and listings into DataFrames."""
