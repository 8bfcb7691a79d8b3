"""Read-only reports over the warehouse tables. None of them read the raw sources."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import MissingPeriod
from tallyhouse.models.activity import DEVICE_DATELIST, USER_DATELIST, USER_HITS
from tallyhouse.models.kinds import SnapshotModel
from tallyhouse.models.players import PLAYERS
from tallyhouse.periods import Period
from tallyhouse.plans.catalog import DIMENSION_MODELS
from tallyhouse.plans.daily import require_day
from tallyhouse.reports import careers, traffic, users
from tallyhouse.sources.warehouse import Warehouse


def activity_flags(model: SnapshotModel, warehouse: Warehouse, day: date) -> DataFrame:
    """Return the bitmap and daily, weekly and monthly flags for each key in a stored date list."""
    return model.operator.activity_flags(warehouse.snapshots(model.table).snapshot(day))


def daily_hits(warehouse: Warehouse, day: date) -> DataFrame:
    """Return total user hits per day up to `day`, rolled up from the stored month arrays."""
    return traffic.daily_metric_totals(_read_hit_arrays(warehouse, day))


def activity_levels(warehouse: Warehouse, day: date) -> DataFrame:
    """Return users and devices by activity level on `day`, with each level's daily hits."""

    def read_with_last_active(model: SnapshotModel) -> DataFrame:
        datelists = warehouse.snapshots(model.table).snapshot(day)
        return datelists.withColumn("last_active", col(model.operator.dates)[0])

    hit_arrays = _read_hit_arrays(warehouse, day)
    return users.hits_by_level(
        *map(read_with_last_active, (USER_DATELIST, DEVICE_DATELIST)), hit_arrays, day
    )


def player_seasons(warehouse: Warehouse, season: int) -> DataFrame:
    """Flatten the nested season histories of a stored player snapshot into rows."""
    operator = PLAYERS.operator
    snapshot = warehouse.snapshots(PLAYERS.table).snapshot(season)
    return operator.unnest(snapshot, operator.label, operator.idle, operator.period)


def star_players(warehouse: Warehouse, season: int) -> DataFrame:
    """Rank the star players in a stored snapshot by scoring improvement."""
    return careers.star_improvement(warehouse.snapshots(PLAYERS.table).snapshot(season))


def read_entity_rows(
    warehouse: Warehouse, table_name: str, entity_name: str, period: int | None = None
) -> DataFrame:
    """Read one entity's rows from the `players` or `actors` dimension, for one or all periods.

    An unknown name returns no rows. A missing table or period raises an error. Files are sorted
    by name, so the scan skips nearly all of each snapshot.
    """
    model = DIMENSION_MODELS.get(table_name)
    if (
        model is None
        or not (snapshots := warehouse.snapshots(model.table)).loaded_periods()
    ):
        raise MissingPeriod(f"{table_name} is not a stored dimension")
    rows = snapshots.read() if period is None else snapshots.snapshot(period)
    (key,) = model.operator.keys
    return rows.filter(col(key) == entity_name)


def _read_hit_arrays(warehouse: Warehouse, day: date) -> DataFrame:
    require_day(warehouse, day, [USER_HITS.table.name])
    stored = warehouse.table(USER_HITS.table).read(metric_name=USER_HITS.metric)
    return USER_HITS.operator.cut_back(stored, day)


# Maps each report name to its function and the type of its period argument.
REPORTS: dict[str, tuple[Callable[[Warehouse, Period], DataFrame], type]] = {
    "user-flags": (partial(activity_flags, USER_DATELIST), date),
    "device-flags": (partial(activity_flags, DEVICE_DATELIST), date),
    "daily-hits": (daily_hits, date),
    "activity-levels": (activity_levels, date),
    "player-seasons": (player_seasons, int),
    "star-players": (star_players, int),
}
