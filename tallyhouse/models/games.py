"""The game fact table: one row per game date, team and player.

Box-score lines contain duplicates, with nothing to identify the latest version. To deduplicate
deterministically, lines are sorted by all columns (ascending, nulls last) and the first is kept.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.text import clock_minutes, has_marker
from tallyhouse.operators.audits import first_violation
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.operators.monthly import Measure, MonthlyArrays
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.tables import TableSpec

LINE_COLUMNS = tuple(column.split()[0] for column in SCHEMAS["game_details"].split(","))
HEADER_COLUMNS = ("game_date_est", "season", "home_team_id")
LINE_KEY = ("game_id", "team_id", "player_id")
FACT_KEY = ("dim_game_date", "dim_team_id", "dim_player_id")

# Maps each absence flag to the marker in a line's comment that sets it.
ABSENCE_MARKERS = {
    "dim_did_not_play": "DNP",
    "dim_did_not_dress": "DND",
    "dim_not_with_team": "NWT",
}

# Maps box-score and game header columns to fact table columns. The `source_` columns are kept for
# lineage and for comparing a fact with late-arriving lines.
FACT_COLUMN_MAPPING = {
    **{column: f"m_{column}" for column in LINE_COLUMNS},
    "game_date_est": "dim_game_date",
    "season": "dim_season",
    "game_id": "source_game_id",
    "team_id": "dim_team_id",
    "player_id": "dim_player_id",
    "player_name": "dim_player_name",
    "start_position": "dim_start_position",
    "comment_text": "source_comment",
    "min_played": "source_clock",
    "turnovers": "m_turnover",
}
LINE_ORDER = tuple(FACT_COLUMN_MAPPING[column] for column in LINE_COLUMNS)
_DERIVED_COLUMNS = {
    "source_comment": tuple(ABSENCE_MARKERS),
    "source_clock": ("m_minutes_played",),
}

GAME_FACTS = TableSpec(
    name="fct_game_details",
    columns="""
        dim_game_date date, dim_season int, dim_team_id bigint, dim_player_id bigint,
        dim_player_name string, dim_start_position string, dim_home_team_id boolean,
        dim_did_not_play boolean, dim_did_not_dress boolean, dim_not_with_team boolean,
        m_minutes_played double, m_fgm int, m_fga int, m_fg3m int, m_fg3a int, m_ftm int,
        m_fta int, m_oreb int, m_dreb int, m_reb int, m_ast int, m_stl int, m_blk int,
        m_turnover int, m_pf int, m_pts int, m_plus_minus int,
        source_game_id bigint, source_comment string, source_clock string, game_month date
    """,
    partition_by=("game_month",),
    key=("game_month", *FACT_KEY),
    rebalance=True,
)

REJECTED_LINES = TableSpec(
    name="fct_game_details_rejected",
    columns=f"{SCHEMAS['game_details']}, reason string",
    partition_by=("reason",),
)

PLAYER_MONTHS = TableSpec(
    name="player_month_arrays",
    columns="""
        player_id bigint, month_start date, pts_array array<bigint>, games_array array<bigint>
    """,
    partition_by=("month_start",),
    key=("player_id", "month_start"),
    rebalance=True,
)


def with_game_headers(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Left join lines to their game headers and add a rejection `reason` (null if valid)."""
    rejection_rules = {
        "unknown_game": isnull("_listed"),
        "no_date": isnull("game_date_est"),
        "no_team": isnull("team_id"),
        "no_player": isnull("player_id"),
    }
    joined = lines.join(games.withColumn("_listed", lit(True)), "game_id", "left")
    return joined.withColumn("reason", first_violation(rejection_rules)).drop("_listed")


def find_rejected_keys(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Return each rejected (game, team, player) as a `key` struct with its `reason`.

    A team can play two games on one date, but the fact key allows only one. The lowest game id is
    kept and the player's other lines are rejected as `second_game`.
    """
    keys = with_game_headers(game_details.select(*LINE_KEY).distinct(), games)
    game_id = col("game_id")
    # Partition rejected keys by game so they cannot displace valid keys or cause null-key skew.
    window = Window.partitionBy(
        "game_date_est", "team_id", "player_id", when(isnotnull("reason"), game_id)
    )
    reason = coalesce(
        "reason", when(game_id > F.min(game_id).over(window), "second_game")
    )
    return keys.select(struct(*LINE_KEY).alias("key"), reason.alias("reason")).dropna()


def get_rejected_lines(game_details: DataFrame, rejected_keys: DataFrame) -> DataFrame:
    """Return one deduplicated line per rejected key, with its `reason`."""
    candidates = bloom_filter_rows(
        game_details, rejected_keys.select("key.*"), LINE_KEY
    )
    # Join on a struct because struct equality is null-safe for its fields.
    lines = (
        candidates.withColumn("key", struct(*LINE_KEY))
        .join(rejected_keys, "key")
        .drop("key")
    )
    return deduplicate_by_key(lines, LINE_KEY, LINE_COLUMNS)


def build_candidate_facts(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Map lines with a non-null fact key to the fact table schema, without deduplicating."""
    return _derive_fact_columns(_get_lines_with_fact_key(game_details, games))


def build_game_facts(
    game_details: DataFrame, games: DataFrame, last_needed: str = LINE_ORDER[-1]
) -> DataFrame:
    """Build one deduplicated fact per game date, team and player.

    Deduplication sorts by `LINE_ORDER`, so columns after the last one a report uses cannot affect
    its result. Pass that column as `last_needed` to prune the later columns and those derived
    from them, so they are neither read nor sorted.
    """
    cutoff = LINE_ORDER.index(last_needed) + 1
    order_by = LINE_ORDER[:cutoff]
    pruned = LINE_ORDER[cutoff:]
    facts = _derive_fact_columns(
        deduplicate_by_key(
            _get_lines_with_fact_key(game_details, games), FACT_KEY, order_by
        )
    )
    return facts.drop(
        *pruned,
        *(name for column in pruned for name in _DERIVED_COLUMNS.get(column, ())),
    )


def drop_staging_columns(facts: DataFrame) -> DataFrame:
    """Drop columns used only for loading, keeping the dimensions and measures."""
    return facts.select(
        *(name for name in facts.columns if name.startswith(("dim_", "m_")))
    )


def build_player_month_arrays(facts: DataFrame) -> DataFrame:
    """Aggregate facts per player and month into arrays of daily points and game counts."""
    arrays = MonthlyArrays(
        ("player_id",), (Measure("pts_array", amount="m_pts"), Measure("games_array"))
    )
    column_mapping = {"dim_player_id": "player_id", "dim_game_date": "date"}
    return arrays.build(facts.withColumnsRenamed(column_mapping))


def _get_lines_with_fact_key(game_details: DataFrame, games: DataFrame) -> DataFrame:
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in FACT_KEY)
    return (
        game_details.join(games, "game_id")
        .withColumnsRenamed(FACT_COLUMN_MAPPING)
        .filter(not_null)
    )


def _derive_fact_columns(lines: DataFrame) -> DataFrame:
    comment = col("source_comment")
    derived = {
        "dim_home_team_id": col("dim_team_id") == col("home_team_id"),
        **{
            flag: has_marker(comment, marker)
            for flag, marker in ABSENCE_MARKERS.items()
        },
        "m_minutes_played": clock_minutes(col("source_clock")),
        "game_month": trunc("dim_game_date", "month"),
    }
    return lines.withColumns(derived).select(*GAME_FACTS.schema.names)
