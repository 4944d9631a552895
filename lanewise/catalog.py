"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewise import examples
from lanewise.plans import (
    audits,
    estimates,
    history,
    ingest,
    inspection,
    lead_times,
    learning,
    network,
    promises,
    reports,
    studies,
)
from lanewise.streaming import jobs as streams

_MODULES = (
    reports,
    history,
    ingest,
    studies,
    inspection,
    audits,
    lead_times,
    promises,
    estimates,
    network,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# A version of each job that can be called with only a SparkSession and a data directory.
EXAMPLES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(examples, name, job) for name, job in JOBS.items()
}
