"""Whole jobs over a folder of source tables (batch, incremental) and their reference SQL."""
