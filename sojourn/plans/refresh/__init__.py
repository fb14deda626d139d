"""Pipelines that rebuild several published tables in one run."""
