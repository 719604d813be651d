"""Utilities for handling data skew in joins, window functions and iterative algorithms."""
