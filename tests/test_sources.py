"""Test that batch and streaming reads reject files missing a declared column."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import SchemaMismatch
from tallyhouse.models.actors import ACTORS
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.sources.raw import Sources, read_source, stream_source
from tallyhouse.streaming import web
from tests.samples import make_hit, season, make_source_table, write_sources
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, source, column",
    [
        ("players_schema_conform", "player_seasons", "draft_year"),
        ("players_season_load", "player_seasons", "pts"),
        ("stream_players_scd", "player_seasons", "pts"),
        ("actors_late_film_restate", "actor_film_updates", "rating"),
        ("web_deliveries_append_and_load", "web_events", "url"),
    ],
)
def test_query_rejects_source_with_missing_column(
    spark, tmp_path, query, source, column
):
    write_sources(tmp_path, {})
    pq.write_table(
        make_source_table(source, []).drop_columns(column),
        tmp_path / f"{source}.parquet",
    )
    with pytest.raises(SchemaMismatch, match=f"lacks {column}"):
        QUERIES[query](spark, str(tmp_path))


def test_load_publishes_nothing_if_one_file_has_renamed_column(
    spark, tmp_path, warehouse
):
    source_dir = tmp_path / "raw files" / "actor_films.parquet"
    source_dir.mkdir(parents=True)
    films = make_source_table(
        "actor_films", [{"actor": "a", "film_year": 1976, "filmid": "f"}]
    )
    for part, table in enumerate(
        [films, films.rename_columns({"film_year": "year"}), films]
    ):
        pq.write_table(table, source_dir / f"{part}.parquet")
    loader = SnapshotLoader(ACTORS, Sources(spark, str(source_dir.parent)), warehouse)
    with pytest.raises(SchemaMismatch, match="1.parquet lacks film_year"):
        loader.seed(1976)
    assert loader.table.loaded_periods() == []


@pytest.mark.parametrize("lacking", [1, 128])
def test_validates_every_file_in_large_directory(spark, tmp_path, lacking):
    source_dir = tmp_path / "player_seasons.parquet"
    source_dir.mkdir()
    seasons = make_source_table("player_seasons", [season("a", 2000, 1.0)])
    for part in range(130):
        table = seasons.drop_columns("pts") if part == lacking else seasons
        pq.write_table(table, source_dir / f"{part:03d}.parquet")
    with pytest.raises(SchemaMismatch, match=f"{lacking:03d}.parquet lacks pts"):
        read_source(spark, str(tmp_path), "player_seasons")


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    seasons = spark.createDataFrame(
        make_source_table("player_seasons", [season("a", 2000, 1.0)])
    )
    seasons.write.parquet(
        str(tmp_path / "player_seasons.parquet"), partitionBy="season"
    )
    assert_same_rows(read_source(spark, str(tmp_path), "player_seasons"), seasons)


def test_stream_rejects_new_and_existing_files_with_missing_column(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    writer = web.host_arrays(
        stream_source(spark, str(landing_dir), "web_events", 1), warehouse
    )
    events = make_source_table("web_events", [make_hit(1, "2023-01-01")])
    pq.write_table(events.drop_columns("user_id"), landing_dir / "1.parquet")

    with pytest.raises(StreamingQueryException, match="lacks user_id"):
        writer.trigger(availableNow=True).start().awaitTermination()
    with pytest.raises(SchemaMismatch, match="lacks user_id"):
        stream_source(spark, str(landing_dir), "web_events", 1)
    assert warehouse.table(web.LIVE_HOST_ARRAYS).read().isEmpty()
