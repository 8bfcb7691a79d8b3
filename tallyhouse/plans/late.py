"""Repairs for late-arriving events whose day has already been loaded.

A repair recomputes only the keys and days that have a late event, and compares only their stored
rows. It handles any number of days in one rewrite, whereas reloading takes one rewrite per day.
Changes are first written to a repair log table and then applied from there. This leaves an audit
trail that does not depend on the files the repair replaces.

By default, late events are the log rows received after their event date. They can also be passed
in, for example from the browser stream's late-event table, but must be present in the log as well.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.models.events import active_days, event_day, filter_valid_hits, is_late
from tallyhouse.models.kinds import MonthlyModel, SnapshotModel
from tallyhouse.operators.audits import union_with_table_name
from tallyhouse.plans import daily
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.session import run_together
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import Table, TableSpec, get_partition_scope
from tallyhouse.sources.warehouse import Warehouse


def repair_activity(
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    since: date,
    late: DataFrame | None = None,
) -> DataFrame:
    """Repair the five core activity tables as of `day`, for late events dated `since` or later.

    Earlier snapshots are left unchanged. Returns the `repaired_rows` count for each table.
    """
    sources = sources.during(since, day)
    late = staged(_get_late_events(sources, late, since, day))
    common_kwargs = {"sources": sources, "warehouse": warehouse, "late": late}
    repairs = [
        *(
            partial(repair_datelists, model, day=day, **common_kwargs)
            for model in daily.DATELISTS
        ),
        *(
            partial(repair_arrays, model, **common_kwargs)
            for model in daily.MONTH_ARRAYS
        ),
    ]
    changes = zip(daily.TABLES, run_together(warehouse.spark, repairs))
    return union_with_table_name(
        {name: rows.agg(count("*").alias("repaired_rows")) for name, rows in changes}
    )


def repair_datelists(
    model: SnapshotModel,
    sources: Sources,
    warehouse: Warehouse,
    day: date,
    late: DataFrame | None = None,
) -> DataFrame:
    """Merge late events dated up to `day` into that day's date list snapshot.

    The late events alone are enough unless the model has counts: a late row may duplicate a stored
    hit, so its key and day are recomputed from the log. Returns the updated and inserted rows.
    """
    table = warehouse.snapshots(model.table)
    operator = model.operator
    repair_log = _get_repair_log_table(
        model.table, warehouse, "added_dates array<date>, is_new boolean"
    )
    stored = table.snapshot(day)
    events = _get_late_events(sources, late, None, day)
    if operator.counts:
        events = get_affected_events(events, sources["web_events"], operator.keys)
    incoming = staged(model.snapshot(sources.replacing(web_events=events), day))

    affected = stored.join(incoming, list(operator.keys), "semi")
    repair_log.replace(operator.corrections(affected, incoming), date=day)
    table.upsert(repair_log.read(date=day))
    return repair_log.read(date=day).drop("date")


def repair_arrays(
    model: MonthlyModel,
    sources: Sources,
    warehouse: Warehouse,
    since: date | None = None,
    late: DataFrame | None = None,
) -> DataFrame:
    """Recompute the daily values that have late events, for all loaded days or from `since` on.

    For models whose input is individual events. Values are recomputed rather than incremented, so
    the repair is idempotent. Only months with late events are rewritten. Returns the repaired
    rows with their `late_hits` and `action` (`inserted` or `updated`).
    """
    loader = MonthlyLoader(model, sources, warehouse)
    operator = model.operator
    repair_log = _get_repair_log_table(
        model.table, warehouse, "late_hits bigint, action string"
    )
    through = loader.loaded_through()
    join_keys = [*operator.keys, "month_start"]
    late = _get_late_events(sources, late, since, through)
    events = get_affected_events(late, sources["web_events"], operator.keys)
    rows = model.feed(sources.replacing(web_events=events))
    late_hits = count_if(is_late())
    recomputed = staged(
        operator.build(rows, through, extra=[late_hits.alias("late_hits")])
    )

    affected = loader.read(**get_partition_scope(recomputed, ["month_start"])).join(
        recomputed, join_keys, "semi"
    )
    existing_keys = affected.select(*join_keys, lit("updated").alias("action"))
    changes = operator.merge_counts(affected, recomputed, through).join(
        existing_keys, join_keys, "left"
    )
    repair_log.replace(changes.fillna("inserted", "action"), metric_name=model.metric)
    loader.table.upsert(repair_log.read(metric_name=model.metric))
    return repair_log.read(metric_name=model.metric)


def get_affected_events(
    late: DataFrame, event_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the events in `event_log` that match an event in `late` on `keys` and date.

    If the log is partitioned by date, only the matching partitions are read.
    """
    key_dates = staged(active_days(late, *keys))
    candidate_events = filter_valid_hits(event_log, *keys).filter(
        col("date").isin(get_partition_scope(key_dates, ["date"])["date"])
    )
    return candidate_events.join(key_dates, [*keys, "date"], "semi").select(
        *event_log.columns
    )


def _get_late_events(
    sources: Sources,
    provided_events: DataFrame | None,
    since: date | None,
    through: date,
) -> DataFrame:
    late = (
        sources["web_events"].filter(is_late())
        if provided_events is None
        else provided_events
    )
    day = event_day(late)
    return late.filter(day.between(since, through) if since else day <= through)


def _get_repair_log_table(
    target_spec: TableSpec, warehouse: Warehouse, audit_columns: str
) -> Table:
    """Return the table that logs the latest repair for each snapshot date or metric."""
    name = f"{target_spec.name}_repairs"
    columns = f"{target_spec.columns}, {audit_columns}"
    return warehouse.table(TableSpec(name, columns, target_spec.partition_by[:1]))
