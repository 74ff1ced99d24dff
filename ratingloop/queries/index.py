"""Registry of all predefined queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratingloop.queries import (
    dashboard,
    drift,
    ingestion,
    movies,
    preparation,
    quality,
    retraining,
    scoring,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        preparation,
        quality,
        ingestion,
        scoring,
        drift,
        dashboard,
        retraining,
        movies,
        streams,
        upkeep,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
