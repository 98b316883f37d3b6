"""Pipelines and jobs that bind the operators to a folder of catalogue tables."""
