"""Structured Streaming sources, sinks and run helpers."""
