"""Actor models: a yearly cumulative dimension (many films per year) and its SCD Type 2 history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    desc,
    sort_array,
    struct,
)

from tallyhouse.functions.tiers import TierThresholds
from tallyhouse.models.kinds import HistoryModel, SnapshotModel
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.dedup import get_top_n_per_key
from tallyhouse.operators.history import ScdType2
from tallyhouse.sources.tables import TableSpec

# Quality classes and the yearly average rating an actor must exceed to qualify for each.
QUALITY_CLASSES = TierThresholds({"star": 8, "good": 7, "average": 6}, otherwise="bad")


def build_yearly_increments(actor_films: DataFrame) -> DataFrame:
    """Aggregate the films (sorted by id), film count and quality class per actor and year.

    Duplicate rows are counted once. The class and count are computed independently of the `films`
    array, so jobs that do not select `films` avoid collecting it.
    """
    sorted_films = sort_array(collect_list(struct("filmid", "film", "votes", "rating")))
    fields = ("film", "votes", "rating", "filmid")
    return (
        actor_films.filter(col("film_year").isNotNull())
        .dropDuplicates(["actor", "film_year", "filmid"])
        .groupBy("actor", col("film_year").alias("current_year"))
        .agg(
            arrays_zip(*(sorted_films[name].alias(name) for name in fields)).alias(
                "films"
            ),
            count("*").alias("film_count"),
            QUALITY_CLASSES.classify(avg("rating")).alias("quality_class"),
        )
    )


def upsert_credits(actor_films: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per actor and film id, replacing all columns, even with nulls.

    The latest update is chosen by `received_at`, with the highest `update_id` breaking ties.
    """
    credit_key = ["actor", "filmid"]
    order_by = [desc("received_at"), desc("update_id")]
    latest = get_top_n_per_key(updates, credit_key, order_by, 1, "_rank").select(
        *actor_films.columns
    )
    return actor_films.join(latest, credit_key, "anti").unionByName(latest)


ACTORS = SnapshotModel(
    table=TableSpec(
        name="actors",
        columns="""
            actor string, current_year int,
            films array<struct<film:string,votes:int,rating:float,filmid:string>>,
            quality_class string, is_active boolean
        """,
        partition_by=("current_year",),
        key=("actor", "current_year"),
        labels={"quality_class": QUALITY_CLASSES.labels},
        bucket_by=("actor",),
    ),
    operator=CumulativeDimension(
        keys=("actor",), period="current_year", history="films", label="quality_class"
    ),
    feed=lambda sources: build_yearly_increments(sources["actor_films"]),
)

ACTORS_SCD = HistoryModel(
    table=TableSpec(
        name="actors_scd",
        columns="""
            actor string, quality_class string, is_active boolean, start_date int, end_date int,
            current_year int, as_of int
        """,
        partition_by=("as_of",),
        key=("as_of", "actor", "start_date"),
        labels={"quality_class": QUALITY_CLASSES.labels},
        bucket_by=("actor",),
    ),
    operator=ScdType2(
        keys=("actor",),
        tracked=("quality_class", "is_active"),
        period="current_year",
        start="start_date",
        end="end_date",
    ),
    dimension=ACTORS,
)
