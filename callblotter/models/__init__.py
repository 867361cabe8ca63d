"""Planning models trained on the call archive. See `jobs` for the entry points."""
