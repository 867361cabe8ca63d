"""Batch jobs over the call archive. Their entry points are in `jobs`.

String comparisons are exact, duplicate rows are counted, and days and hours are in UTC.
"""
