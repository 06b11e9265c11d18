"""Ready-to-run jobs. Each reads its inputs from ``source`` and returns a result DataFrame.

``source`` is a folder of Parquet tables or a store written by the consumer. Jobs that write output
take a ``target`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.jobs import (
    candles,
    dashboard,
    ingest,
    live,
    monitoring,
    order_flow,
    publishing,
    research,
    surveillance,
)

JOB_MODULES = (
    ingest,
    publishing,
    candles,
    dashboard,
    surveillance,
    live,
    monitoring,
    order_flow,
    research,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
