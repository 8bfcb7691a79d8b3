"""Streaming jobs over box-score lines and player seasons."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    trunc,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.errors import SchemaMismatch
from tallyhouse.models.games import (
    FACT_KEY,
    GAME_FACTS,
    LINE_ORDER,
    REJECTED_LINES,
    build_candidate_facts,
    with_game_headers,
)
from tallyhouse.models.players import PLAYERS_SCD, build_season_increments
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.sources.tables import get_partition_scope
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import append_batch, batch_table_spec, for_each_batch

REJECTED_STREAM_LINES = batch_table_spec(
    "fct_game_details_stream_rejected", REJECTED_LINES.columns
)
LIVE_PLAYERS_SCD = replace(
    PLAYERS_SCD.table,
    name="live_players_scd",
    columns=f"{PLAYERS_SCD.table.columns}, shard int",
    partition_by=("as_of", "shard"),
    bucket_by=(),
    rebalance=True,
)


def game_facts(
    game_details: DataFrame, games: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert incoming lines into the game fact table; quarantine those without a game or key.

    Incoming and existing rows are deduplicated with the same ordering as the batch load, so the
    job can take over a batch-loaded table, and a later line can replace an existing one.
    """
    table = warehouse.table(GAME_FACTS)
    quarantine = warehouse.table(REJECTED_STREAM_LINES)

    def upsert_facts(batch_df: DataFrame, batch_id: int) -> None:
        batch_games = games.join(batch_df.select("game_id").distinct(), "game_id")
        months = batch_games.select(trunc("game_date_est", "month").alias("game_month"))
        incoming = build_candidate_facts(batch_df, games)
        table.rewrite(
            lambda existing: deduplicate_by_key(
                existing.unionByName(incoming), FACT_KEY, LINE_ORDER
            ),
            **get_partition_scope(months, GAME_FACTS.partition_by),
        )

    def quarantine_rejected(batch_df: DataFrame, batch_id: int) -> None:
        rejected = with_game_headers(batch_df, games).filter(isnotnull("reason"))
        append_batch(quarantine, rejected, batch_id)

    return for_each_batch(
        game_details, warehouse, GAME_FACTS.name, upsert_facts, quarantine_rejected
    )


def player_history(
    player_seasons: DataFrame, warehouse: Warehouse, as_of: int, shards: int = 16
) -> DataStreamWriter:
    """Maintain the players' SCD Type 2 history as of a season, allowing out-of-order rows.

    The history table also serves as the job's state: a player's active versions record the scoring
    class of every season received so far. The player's versions are rebuilt from those seasons and
    the new ones. Players are hashed into `shards` partitions, and a batch rewrites only the shards
    containing its players. The shard count is fixed when the job first starts.
    """
    name = f"{LIVE_PLAYERS_SCD.name}-{as_of}"
    shard_log = warehouse.progress(f"_checkpoints/{name}-shards")
    if not shard_log.entries():
        shard_log.record(shards)
    elif shard_log.entries() != [str(shards)]:
        raise SchemaMismatch(
            f"{name} has {shard_log.entries()[0]} shards, not {shards}"
        )
    shard = pmod(xxhash64("player_name"), lit(shards)).cast("int").alias("shard")
    table = warehouse.table(LIVE_PLAYERS_SCD)
    scd = PLAYERS_SCD.operator
    season = explode(sequence(scd.start, scd.end)).alias(scd.period)

    def rebuild_history(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        affected, unaffected = (
            existing.join(incoming, "player_name", how) for how in ("semi", "anti")
        )
        existing_seasons = affected.filter("is_active").select(
            "player_name", season, "scoring_class"
        )
        # Deduplicate, since a replayed batch contains seasons that are already stored.
        seasons = (
            existing_seasons.unionByName(incoming).repartition("player_name").distinct()
        )
        versions = PLAYERS_SCD.versions(seasons, as_of)
        return unaffected.unionByName(
            PLAYERS_SCD.stamped(versions, as_of).select("*", shard)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_shards = get_partition_scope(batch_df.select(shard), ["shard"])
        table.rewrite(
            lambda existing: rebuild_history(existing, batch_df),
            as_of=as_of,
            **affected_shards,
        )

    increments = build_season_increments(player_seasons.filter(col("season") <= as_of))
    updates = increments.select("player_name", scd.period, "scoring_class")
    return for_each_batch(updates, warehouse, name, process_batch)
