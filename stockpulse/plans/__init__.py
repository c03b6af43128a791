"""Pipelines and report jobs over staging folders."""
