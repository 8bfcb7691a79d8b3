"""Restate the actor tables for late-arriving films, ratings and corrections to past years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from tallyhouse.models.actors import ACTORS, ACTORS_SCD, upsert_credits
from tallyhouse.operators.joins import diff_rows, bloom_filter_rows
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse


def restate_credits(sources: Sources, warehouse: Warehouse, as_of: int) -> DataFrame:
    """Apply `actor_film_updates` to all stored actor snapshots and to the history for `as_of`.

    The updates must include every change since `actor_films`. Only affected actors are rebuilt
    from the sources, so the tables match a full rebuild, and a rerun either finishes an
    interrupted run or is a no-op. Returns the snapshot rows that were `added`, `removed` or
    `changed`, with the bounds of their SCD versions.
    """
    films = sources["actor_films"]
    updates = sources["actor_film_updates"]
    affected_actors = staged(updates.select("actor").distinct())
    credits = bloom_filter_rows(films, affected_actors, ["actor"]).join(
        affected_actors, "actor", "semi"
    )
    restated_credits = staged(upsert_credits(credits, updates))
    history_loader = HistoryLoader(
        ACTORS_SCD, sources.replacing(actor_films=restated_credits), warehouse
    )
    before = _with_version_bounds(
        *map(staged, _read_stored_actor_rows(history_loader, affected_actors, as_of))
    )

    # An update can add years before the table's first year, when no other actors existed yet.
    dimension_loader = history_loader.dimension
    first_year = films.agg(F.min("film_year")).first()[0]
    earlier_years = [
        year
        for year in dimension_loader.source_periods(as_of)
        if first_year is None or year < first_year
    ]
    if years := sorted({*earlier_years, *dimension_loader.table.loaded_periods()}):
        dimension_loader.restate(affected_actors, years)
    history_loader.restate_entities(affected_actors, as_of, "credits")
    after = _with_version_bounds(
        *_read_stored_actor_rows(history_loader, affected_actors, as_of)
    )
    return diff_rows(before, after, ACTORS.table.key)


def _read_stored_actor_rows(
    loader: HistoryLoader, actors: DataFrame, as_of: int
) -> list[DataFrame]:
    """Read snapshot rows and versions for `actors`, plus unaffected Bloom filter false positives."""
    dfs = (loader.dimension.table.read(), loader.versions(as_of))
    return [bloom_filter_rows(df, actors, ["actor"]) for df in dfs]


def _with_version_bounds(snapshot_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the start and end of the matching SCD version to each snapshot row.

    A fixed partition count avoids shuffling the films again when two results are compared.
    """
    join_keys = list(ACTORS.table.key)
    num_partitions = int(
        snapshot_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    year = explode(sequence("start_date", "end_date")).alias("current_year")
    bounds_df = versions.select("actor", year, "start_date", "end_date")
    return snapshot_df.repartition(num_partitions, *join_keys).join(
        bounds_df, join_keys, "left"
    )
