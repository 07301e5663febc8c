"""Distributed building blocks: per-user timelines, rule sets, statistics and models."""
