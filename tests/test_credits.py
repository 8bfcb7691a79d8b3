from unittest.mock import patch

import pytest

from tallyhouse.models.actors import ACTORS, ACTORS_SCD, upsert_credits
from tallyhouse.operators import joins
from tallyhouse.plans.credits import restate_credits
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.sources.tables import TableSpec
from tests.support import assert_same_rows, failing, get_final_plan, rows, settings


def test_restatement_matches_rebuild_after_failure_and_is_idempotent(
    awkward, warehouse
):
    loader = HistoryLoader(ACTORS_SCD, awkward, warehouse)
    loader.dimension.backfill(1976)
    loader.seed(1976)
    with failing("move", within="actors_scd/"):
        restate_credits(awkward, warehouse, 1976)
    assert not restate_credits(awkward, warehouse, 1976).isEmpty()
    assert restate_credits(awkward, warehouse, 1976).isEmpty()

    films = upsert_credits(awkward["actor_films"], awkward["actor_film_updates"])
    rebuild_loader = HistoryLoader(
        ACTORS_SCD, awkward.replacing(actor_films=films), warehouse
    )
    assert rebuild_loader.drift(1976).isEmpty()
    snapshots = ACTORS.operator.snapshots(rebuild_loader.dimension.rows, None, 1976)
    assert_same_rows(snapshots, loader.dimension.table.read())
    assert loader.dimension.table.loaded_periods() == list(range(1964, 1977))


def test_restatement_copies_unaffected_actors_and_avoids_extra_shuffle(
    spark, awkward, warehouse
):
    loader = HistoryLoader(ACTORS_SCD, awkward, warehouse)
    loader.dimension.backfill(1976)
    loader.seed(1976)
    checked_actors_by_table = {}
    original_checked = TableSpec.checked

    def record_checked_actors(spec, df):
        checked_actors_by_table[spec.name] = set(rows(df, "actor"))
        return original_checked(spec, df)

    with patch.object(TableSpec, "checked", record_checked_actors):
        changes = restate_credits(awkward, warehouse, 1976)
    updated_actors = set(rows(awkward["actor_film_updates"], "actor"))
    assert checked_actors_by_table["actors"] <= updated_actors
    assert set(rows(loader.dimension.table.read(), "actor")) - updated_actors
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_union, _ = get_final_plan(changes).split("Union", 1)
    assert "Exchange" not in plan_above_union


@pytest.mark.parametrize("words", [1, 4, 1000])
def test_bloom_anti_join_is_exact_with_saturated_filter(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    films_df = spark.range(600).selectExpr("id AS film", "nullif(id DIV 2, 1) AS actor")
    excluded_actors_df = spark.range(0, 300, 3).toDF("actor")
    unmatched_df = joins.bloom_anti_join(films_df, excluded_actors_df, ["actor"])
    assert_same_rows(unmatched_df, films_df.join(excluded_actors_df, "actor", "anti"))
