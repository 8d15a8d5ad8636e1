"""Readers for landed tables, trip CSV files, ZIP archives and civic feeds."""
