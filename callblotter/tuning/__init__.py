"""Performance analysis of the streaming jobs, based on their progress reports. Entry points are in `jobs`."""
