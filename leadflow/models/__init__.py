"""Spark ML pipelines: the served lead scorer and the baseline models."""
