"""Analytical reports that supplement the marts. Each takes DataFrames and returns a DataFrame."""
