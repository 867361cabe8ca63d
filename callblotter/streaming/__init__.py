"""Structured Streaming jobs over the call topic. Their entry points are in `jobs`."""
