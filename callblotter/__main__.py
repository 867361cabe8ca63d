"""CLI entry point for `python -m callblotter` and `spark-submit`."""

from callblotter.cli import main

if __name__ == "__main__":
    main()
