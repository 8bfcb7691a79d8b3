"""Batch ingestion into the date-partitioned event log.

With an unpartitioned log, a daily load must open every file and read all row groups whose time
range overlaps its day. With date partitions it reads just one. Each day is subpartitioned by batch
ID (the `delivery` column), so late-arriving rows are appended without rewriting existing data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit, to_date, translate
from pyspark.sql.types import StructType

from tallyhouse.errors import ConstraintViolation, WarehouseError
from tallyhouse.operators.schema import require_types
from tallyhouse.periods import Period
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import SCHEMAS, Sources
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse

# Named after the source so that its parent directory can be used as a source directory.
EVENTS_BY_DAY = TableSpec(
    name="web_events.parquet",
    columns=f"{SCHEMAS['web_events']}, event_date date, delivery string",
    partition_by=("event_date", "delivery"),
    rebalance=True,
)


def store_events_by_day(web_events: DataFrame, target: Warehouse) -> str | None:
    """Append a batch to the event log in `target` and return its ID, or None if it is empty.

    A batch holds all rows received within a time range of any length, and its ID is built from its
    minimum and maximum `received_at`. It replaces stored batches contained in that range, so the
    write is idempotent. Any other overlap with a stored batch is rejected.
    """
    table = target.table(EVENTS_BY_DAY)
    if target.files.glob(f"{table.path}/*.parquet"):
        raise WarehouseError(f"{table.path} holds a flat log; choose another target")
    events = require_types(web_events, StructType.fromDDL(SCHEMAS["web_events"]))
    if (time_range := _get_received_time_range(events)) is None:
        return None

    batch_start, batch_end = time_range
    batch_id = f"{batch_start}_{batch_end}"
    replaced_ids = []
    for stored_id in table.values("delivery"):
        stored_start, stored_end = stored_id.split("_")
        if batch_start <= stored_start and stored_end <= batch_end:
            replaced_ids.append(stored_id)
        elif stored_start <= batch_end and batch_start <= stored_end:
            raise ConstraintViolation(
                f"delivery {batch_id} overlaps the stored delivery {stored_id}"
            )
    batch = events.withColumns(
        {"event_date": to_date("event_time"), "delivery": lit(batch_id)}
    )
    table.replace(batch, delivery=sorted({batch_id, *replaced_ids}))
    return batch_id


def get_batch_date_range(batch_id: str) -> list[date]:
    """Parse the first and last received dates from a batch ID."""
    return [
        date.fromisoformat(timestamp.partition("T")[0])
        for timestamp in batch_id.split("_")
    ]


def partition_sources_by_day(sources: Sources, periods: Sequence[Period]) -> Sources:
    """Return sources that let each load of the consecutive `periods` read only its own events.

    For multiple days of an unpartitioned log, one scan stages the events partitioned by date.
    """
    if len(periods) < 2 or not isinstance(periods[0], date):
        return sources
    events = sources.during(periods[0], periods[-1])["web_events"]
    if "event_date" in events.columns:
        return sources
    events_with_date = events.withColumn("event_date", to_date("event_time"))
    return sources.replacing(web_events=staged(events_with_date, by="event_date"))


def _get_received_time_range(events: DataFrame) -> tuple[str, str] | None:
    """Return the minimum and maximum `received_at` as sortable, filename-safe strings."""
    bounds = (
        translate(agg_func("received_at").cast("string"), " :", "T")
        for agg_func in (F.min, F.max)
    )
    start, end, null_count = events.agg(
        *bounds, count_if(isnull("received_at"))
    ).first()
    if null_count:
        raise ConstraintViolation(f"{null_count} delivered rows have no received_at")
    return (start, end) if start else None
