"""Structured Streaming monitors: refutation by file, rule violation counts, sensor ranges."""

from .monitor import read_file_stream, refutation_by_file, rule_violation_counts, sensor_ranges

__all__ = ["read_file_stream", "refutation_by_file", "rule_violation_counts", "sensor_ranges"]
