"""Data quality queries that audit the sources before a load.

They count raw rows, including duplicates, and report violations instead of failing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.audits import find_label_violations
from tallyhouse.plans.audits import audit_keys
from tallyhouse.reports import quality
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse

# Valid starting positions: forward, centre and guard.
START_POSITIONS = ("F", "C", "G")


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size of each source and the range of its period and ID columns."""
    return quality.source_profile(Sources(spark, source_dir))


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each source's duplicate and incomplete keys and return their counts per table."""
    return audit_keys(Sources(spark, source_dir), Warehouse.scratch(spark))


def audit_enum_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invalid start position with the first game in which it appears."""
    game_details = read_source(spark, source_dir, "game_details")
    first_game = F.min("game_id").alias("first_game_id")
    return find_label_violations(
        game_details, "start_position", START_POSITIONS, first_game
    )


def audit_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source rows dropped by the device and fact loads for missing keys or failed lookups."""
    return quality.row_validation_counts(Sources(spark, source_dir))


def audit_event_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report arrival delays in days and cumulative completeness for each event date."""
    return quality.arrival_delays(read_source(spark, source_dir, "web_events"))
