"""Registry of jobs by name. A job is a public function in a package's `jobs` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from callblotter.archive import jobs as archive
from callblotter.feeds import jobs as feeds
from callblotter.linking import jobs as linking
from callblotter.models import jobs as models
from callblotter.streaming import jobs as streaming
from callblotter.tuning import jobs as tuning

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(streaming, feeds, archive, tuning, linking, models)
