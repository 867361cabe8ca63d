"""Batch jobs for the input feeds: export files, code lists and the topic. Their entry points are in `jobs`.

A delivered file is valid if it contains a single JSON array of objects. Any other file is skipped entirely.
"""
