"""Audit source tables for duplicate and null keys that would break a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tallyhouse.models.events import HIT_KEY
from tallyhouse.models.games import GAME_FACTS, LINE_KEY
from tallyhouse.operators.audits import union_with_table_name, find_key_violations
from tallyhouse.sources.raw import SCHEMAS, Sources
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse

AUDITED_KEYS = {
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actor", "filmid"),
    "games": ("game_id",),
    "game_details": LINE_KEY,
    "devices": ("device_id",),
    "web_events": HIT_KEY,
    GAME_FACTS.name: ("game_date_est", "team_id", "player_id"),
}

KEY_VIOLATIONS = TableSpec(
    name="offending_keys",
    columns="table_name string, key string, has_null boolean, row_count bigint",
    partition_by=("table_name",),
)


def audit_keys(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Write every key that is duplicated or contains a null, and return the totals per table.

    The fact table is audited as if deduplicating box-score lines were the only cleaning step.
    """
    lines = sources["game_details"].select(*LINE_KEY).distinct()
    games = sources["games"]
    tables = sources.replacing(**{GAME_FACTS.name: lines.join(games, "game_id")})
    violations_table = warehouse.table(KEY_VIOLATIONS)
    violations_table.replace(
        union_with_table_name(
            {
                name: find_key_violations(tables[name], keys)
                for name, keys in AUDITED_KEYS.items()
            }
        )
    )

    source_names = [name for name in AUDITED_KEYS if name in SCHEMAS]
    table_counts = {
        name: sources[name].agg(count("*").alias("size")) for name in source_names
    }
    lines_per_game = lines.groupBy("game_id").count().join(games, "game_id")
    table_counts[GAME_FACTS.name] = lines_per_game.agg(
        zeroifnull(F.sum("count")).alias("size")
    )

    has_null = col("has_null")
    row_count = col("row_count")
    return (
        union_with_table_name(table_counts)
        .unionByName(violations_table.read(), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum("size").alias("row_count"),
            F.sum(when(has_null, row_count).otherwise(0)).alias("null_key_rows"),
            count_if(~has_null).alias("repeated_keys"),
            F.sum(when(~has_null, row_count - 1).otherwise(0)).alias("surplus_rows"),
        )
    )
