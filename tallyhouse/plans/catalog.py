"""Registry of warehouse loaders and tables, keyed by name."""

from tallyhouse.models import activity, actors, games, players
from tallyhouse.models.kinds import HistoryModel, MonthlyModel, SnapshotModel
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.history import ScdType2
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

Loader = SnapshotLoader | HistoryLoader | MonthlyLoader

DIMENSION_MODELS = {
    model.table.name: model for model in (players.PLAYERS, actors.ACTORS)
}
CUMULATIVE_MODELS = DIMENSION_MODELS | {
    model.table.name: model
    for model in (
        activity.USER_DATELIST,
        activity.DEVICE_DATELIST,
        activity.PAGE_DATELIST,
        activity.HOST_DATELIST,
    )
}
SNAPSHOT_MODELS = CUMULATIVE_MODELS | {
    model.table.name: model
    for model in (players.PLAYER_ATTRIBUTES_SCD, activity.USER_BITMAP)
}
HISTORY_MODELS = {
    model.table.name: model for model in (players.PLAYERS_SCD, actors.ACTORS_SCD)
}
MONTHLY_MODELS = {
    model.name: model
    for model in (
        activity.USER_HITS,
        activity.USER_URLS,
        activity.PAGE_HITS,
        activity.HOST_HITS,
    )
}
MODELS = SNAPSHOT_MODELS | HISTORY_MODELS | MONTHLY_MODELS
TABLES = {
    spec.name: spec
    for spec in (*(model.table for model in MODELS.values()), games.GAME_FACTS)
}

_LOADERS_BY_MODEL_TYPE = {
    SnapshotModel: SnapshotLoader,
    HistoryModel: HistoryLoader,
    MonthlyModel: MonthlyLoader,
}


def is_yearly(name: str) -> bool:
    """Return whether the named model in `MODELS` uses yearly rather than daily periods."""
    return isinstance(MODELS[name].operator, CumulativeDimension | ScdType2)


def get_loader(name: str, sources: Sources, warehouse: Warehouse) -> Loader:
    """Return the loader for a model in `MODELS`. All loaders have `seed`, `load` and `catch_up`."""
    model = MODELS[name]
    return _LOADERS_BY_MODEL_TYPE[type(model)](model, sources, warehouse)


def get_table(name: str, warehouse: Warehouse) -> Table:
    """Return the warehouse table for a name in `TABLES`."""
    has_snapshots = name in SNAPSHOT_MODELS or name in HISTORY_MODELS
    return (
        warehouse.snapshots(TABLES[name])
        if has_snapshots
        else warehouse.table(TABLES[name])
    )
