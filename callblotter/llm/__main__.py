"""Run a corpus job with `python -m callblotter.llm JOB`. Accepts the same options as the main CLI."""

from callblotter.catalog import discover_jobs
from callblotter.cli import main
from callblotter.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
