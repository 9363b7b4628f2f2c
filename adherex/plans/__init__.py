"""Compositions of operators: feature tables, model data, jobs."""
