"""Queries on the actor dimension and its SCD Type 2 history.

An actor appears from their first film year onward and is active in years with a film. Their
quality class is based on the mean rating in their latest active year. Rows are deduplicated, films
without a year are excluded, and names are matched exactly.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, min_by, struct

from tallyhouse.models.actors import ACTORS, ACTORS_SCD
from tallyhouse.operators.audits import lookup
from tallyhouse.plans.credits import restate_credits
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.queries.scratch import (
    run_backfill,
    run_incremental_load,
    run_history_merge,
)
from tallyhouse.reports import careers
from tallyhouse.reports.loads import history_totals
from tallyhouse.session import run_together
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse

DEFAULT_YEAR = 1976


def actors_year_load(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Incrementally load a year of films into the actor dimension and return its snapshot.

    The result has one row per actor; `films` is ordered by year and ID.
    """
    return run_incremental_load(spark, source_dir, ACTORS, year)


def actors_snapshots_backfill(
    spark: SparkSession, source_dir: str, through: int = DEFAULT_YEAR
) -> DataFrame:
    """Backfill every yearly snapshot of the actor dimension in one job.

    Equivalent to loading year by year. Use it for an initial load or after a correction.
    """
    return run_backfill(spark, source_dir, ACTORS, through)


def actors_scd_backfill(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_YEAR
) -> DataFrame:
    """Backfill the actors' SCD Type 2 history, setting each version's period to its end year."""
    loader = HistoryLoader(
        ACTORS_SCD, Sources(spark, source_dir), Warehouse.scratch(spark)
    )
    loader.seed(as_of, stamp_with_end=True)
    return loader.versions(as_of)


def actors_scd_incremental(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Merge a year into the history, opening a version when quality class or activity changes.

    Returns the full history, whose versions match those of a rebuild.
    """
    return run_history_merge(spark, source_dir, ACTORS_SCD, year).versions(year)


def actors_scd_catch_up_resume(
    spark: SparkSession, source_dir: str, first: int = 1971, last: int = DEFAULT_YEAR
) -> DataFrame:
    """Interrupt and resume a catch-up of the dimension and history; return yearly change counts.

    The first run stops between the middle year's two writes, and the second resumes from there.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    interrupted_loader = HistoryLoader(ACTORS_SCD, sources, warehouse)
    builds = (interrupted_loader.dimension.seed, interrupted_loader.seed)
    run_together(spark, [partial(build, first - 1) for build in builds])
    middle_year = (first + last) // 2
    interrupted_loader.catch_up(middle_year - 1)
    interrupted_loader.dimension.load(middle_year)

    resumed_loader = HistoryLoader(ACTORS_SCD, sources, warehouse)
    resumed_loader.catch_up(last)
    totals = history_totals(
        resumed_loader.table.read(), ACTORS_SCD.operator, first, last
    )
    column_renames = {
        change_type: f"{change_type}_actors"
        for change_type in ("new", "changed", "unchanged")
    }
    return totals.withColumnsRenamed({"as_of": "current_year", **column_renames})


def actors_late_film_restate(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_YEAR
) -> DataFrame:
    """Apply late and corrected credits to the snapshots and history, and return the changed rows.

    A credit's latest update fully replaces it and may move it to another year or remove it from
    all years. Each row includes its version's start and end, so a year also counts as changed when
    only those bounds change.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    loader = HistoryLoader(ACTORS_SCD, sources, warehouse)
    run_together(
        spark,
        [partial(build, as_of) for build in (loader.dimension.backfill, loader.seed)],
    )
    return restate_credits(sources, warehouse, as_of)


def actor_comebacks(
    spark: SparkSession, source_dir: str, through: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each actor comeback after inactive years, with the quality class before and after."""
    return careers.comebacks(ACTORS.feed(Sources(spark, source_dir)), through)


def actor_lookup(
    spark: SparkSession, source_dir: str, actor: str | None = None
) -> DataFrame:
    """Return all source rows for one actor, defaulting to the actor with the most films.

    Intended for spot checks: rows are returned raw, including duplicates and nulls.
    """
    films = read_source(spark, source_dir, "actor_films")
    if actor is not None:
        return lookup(films, actor=actor)
    film_counts = films.groupBy("actor").agg(count_distinct("filmid").alias("films"))
    top_actor = film_counts.agg(min_by("actor", struct(-col("films"), "actor")))
    return lookup(films, actor=top_actor.scalar())
