"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    actors,
    arrays,
    audits,
    datelists,
    engagement,
    events,
    games,
    players,
    runs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        players,
        actors,
        games,
        events,
        datelists,
        arrays,
        engagement,
        audits,
        runs,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
