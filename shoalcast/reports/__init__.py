"""Diagnostic reports on job inputs and outputs. They take DataFrames and do not write tables."""
