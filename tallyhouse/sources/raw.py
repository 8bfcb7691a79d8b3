"""Raw source readers and their declared schemas.

Spark fills a declared column with nulls when it is missing from a file, which would silently
corrupt every downstream load. These readers raise an error for such files instead.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    raise_error,
    spark_partition_id,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tallyhouse.errors import SchemaMismatch
from tallyhouse.periods import Period
from tallyhouse.sources.files import Files
from tallyhouse.sources.parquet import read_column_types, day_range_options
from tallyhouse.sources.tables import require_no_pending_commit

SCHEMAS = {
    "player_seasons": """
        player_name string, college string, country string, draft_year string,
        season int, gp int, pts float, reb float, ast float
    """,
    "actor_films": """
        actor string, film_year int, film string, votes int, rating float, filmid string
    """,
    "games": "game_id bigint, game_date_est date, season int, home_team_id bigint",
    "game_details": """
        game_id bigint, team_id bigint, player_id bigint, player_name string,
        start_position string, comment_text string, min_played string,
        fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, reb int,
        ast int, stl int, blk int, turnovers int, pf int, pts int, plus_minus int
    """,
    "devices": "device_id decimal(38,0), browser_type string",
    "web_events": """
        user_id decimal(38,0), device_id decimal(38,0), host string, url string,
        event_time timestamp_ntz, received_at timestamp_ntz
    """,
    "actor_film_updates": """
        update_id bigint, actor string, film_year int, film string, votes int, rating float,
        filmid string, received_at timestamp_ntz
    """,
}

# Number of Parquet footers to read concurrently.
_FOOTER_READERS = 8
# Per-type sentinels that never occur in source data, returned for columns missing from new files.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "int": "-2147480123",
    "bigint": "-9223372036854770123L",
    "float": "-3.40123E38F",
    "decimal(38,0)": "-99999999999999999999999999999999990123BD",
    "date": "DATE '9876-01-23'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-01-23 01:23:45'",
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` under `source_dir` with its declared schema."""
    return _read_with_footer_validation(spark, f"{source_dir}/{name}.parquet", name)


def read_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any number of new files for the source `name`, validating each one as it is read."""
    _read_with_footer_validation(spark, path, name, recursiveFileLookup=True)
    return _read_with_lazy_validation(spark.read, path, name)


def stream_source(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from `landing_dir` with the schema of the source `name`.

    If a later file is missing a column that the job uses, its micro-batch fails.
    """
    _read_with_footer_validation(spark, landing_dir, name, recursiveFileLookup=True)
    # By default Spark would skip a file that lands a week after it was written.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return _read_with_lazy_validation(
        spark.readStream.options(**options), landing_dir, name
    )


def _read_with_footer_validation(
    spark: SparkSession, path: str, name: str, **options: object
) -> DataFrame:
    """Read `path` after checking that the footer of every file has the declared columns."""
    require_no_pending_commit(Files(spark, path), path)
    df = spark.read.schema(SCHEMAS[name]).parquet(path, **options)
    files = sorted(df.inputFiles())
    expected_columns = StructType.fromDDL(SCHEMAS[name]).names

    def validate_file(file: str) -> None:
        partition_columns = (
            part.partition("=")[0] for part in file.split("/") if "=" in part
        )
        actual_columns = {*read_column_types(spark, file), *partition_columns}
        if missing := [
            column for column in expected_columns if column not in actual_columns
        ]:
            raise SchemaMismatch(f"{file} lacks {', '.join(missing)}")

    with ThreadPoolExecutor(_FOOTER_READERS) as pool:
        list(pool.map(validate_file, files))
    return df


def _read_with_lazy_validation(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Read `path` so that evaluating a column raises an error if it is missing from a file."""
    schema = StructType.fromDDL(SCHEMAS[name])
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }

    def require_column(field: StructField) -> Column:
        is_missing = col(field.name) == expr(field.metadata["EXISTS_DEFAULT"])
        error = raise_error(f"a file in {path} lacks {field.name}")
        return when(is_missing, error).otherwise(col(field.name)).alias(field.name)

    df = reader.schema(schema).parquet(path, recursiveFileLookup=True)
    return df.select(*map(require_column, schema))


class Sources:
    """Raw sources by name. Sources without a DataFrame override are read lazily from `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self._spark = spark
        self._folder = folder
        self._given = overrides
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given or self._folder is None:
            return self._given[name]
        if name not in self._read:
            self._read[name] = read_source(self._spark, self._folder, name)
        return self._read[name]

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with `overrides` applied."""
        sources = Sources(self._spark, self._folder, **{**self._given, **overrides})
        sources._read = self._read
        return sources

    def during(self, start: Period, end: Period) -> "Sources":
        """Return these sources with web events filtered to the days `start` through `end`.

        Yearly periods are not filtered. A log partitioned by day uses partition pruning. An
        unpartitioned log skips row groups and pages outside the range, which eliminates most of
        the data as long as rows are stored in arrival order.
        """
        if not isinstance(start, date):
            return self
        events = self["web_events"]
        if "event_date" in events.columns:
            return self.replacing(
                web_events=events.filter(col("event_date").between(start, end))
            )
        in_range = to_date("event_time").between(start, end)
        files = [] if "web_events" in self._given else events.inputFiles()
        if files and "int64" in read_column_types(self._spark, files[0])["event_time"]:
            options = day_range_options(self._spark, "event_time", start, end)
            reader = self._spark.read.schema(SCHEMAS["web_events"]).options(**options)
            events = reader.parquet(f"{self._folder}/web_events.parquet")
            # A nondeterministic filter blocks predicate pushdown, preserving the reader's range.
            in_range &= spark_partition_id() >= 0
        return self.replacing(web_events=events.filter(in_range))
