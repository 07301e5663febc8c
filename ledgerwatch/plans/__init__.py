"""Screening, reporting and analysis jobs; each takes and returns DataFrames."""
