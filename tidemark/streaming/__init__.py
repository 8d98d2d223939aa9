"""Structured Streaming sinks: change files into bronze, bronze's feed into silver."""

from tidemark.streaming.bronze import BronzeSink, merge_run

__all__ = ["BronzeSink", "merge_run"]
