"""Reusable DataFrame operators: lookups, grids, windows, statistics, imputation, encodings."""
