"""Reports on the wealth estimate and its underlying market series.

Functions that take a `fact` DataFrame accept either a stored fact table or the output of `build_fact_rows`.
"""
