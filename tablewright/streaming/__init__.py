"""Structured Streaming sinks that give exact results for late, duplicate or out-of-order rows."""
