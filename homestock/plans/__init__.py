"""Pipelines that compute the housing wealth estimate, from raw feeds to published tables."""
