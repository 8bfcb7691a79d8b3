"""Load, repair and inspect a warehouse from the command line."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import periods
from tallyhouse.errors import WarehouseError
from tallyhouse.operators.audits import lookup
from tallyhouse.plans import catalog, daily, late, stored
from tallyhouse.plans.audits import audit_keys
from tallyhouse.plans.credits import restate_credits
from tallyhouse.plans.deliveries import load_event_batch
from tallyhouse.plans.facts import load_game_facts
from tallyhouse.plans.ingest import store_events_by_day
from tallyhouse.plans.rebuild import Horizon, summarize_core_tables, rebuild
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.reports import quality
from tallyhouse.session import build_session
from tallyhouse.sources.bucketed import Bucketing
from tallyhouse.sources.raw import Sources, read_delivery, stream_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import sports, web


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. Returns 0, or 1 if it was refused or names something that is not there."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if "model" in options and catalog.is_yearly(options.model) != isinstance(
        options.period, int
    ):
        parser.error(f"{options.period} is not a period of {options.model}")
    if "report" in options and not isinstance(
        options.period, stored.REPORTS[options.report][1]
    ):
        parser.error(f"{options.period} is not a period of {options.report}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.run(Commands(spark or build_session(), options))
    except (WarehouseError, AnalysisException) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


class Commands:
    """One method per command. Its docstring is the command's help text."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self._spark = spark
        self._options = options

    def rebuild(self) -> None:
        """Rebuild the ten core tables; repeat the command to resume it."""
        options = self._options
        horizon = Horizon(options.season, options.film_year, options.day)
        rebuild(self._sources, self._warehouse, horizon, options.run_name)
        self._print(
            summarize_core_tables(self._warehouse, horizon.rows_beyond(self._sources))
        )

    def daily(self) -> None:
        """Load a day into the five core activity tables; repeat the command to resume it."""
        daily.run_day(self._sources, self._warehouse, self._options.day)
        self._print(daily.summarize_day(self._warehouse, self._options.day))

    def reload(self) -> None:
        """Load a range of days into the five core activity tables again."""
        daily.reload_days(
            self._sources, self._warehouse, self._options.first, self._options.last
        )

    def deliver(self) -> None:
        """Append arrived events to the warehouse's log and bring the five tables up to them."""
        delivery = read_delivery(self._spark, self._options.delivery, "web_events")
        load_event_batch(delivery, self._sources["devices"], self._warehouse)

    def roll_back(self) -> None:
        """Undo the loads after a day in the five core activity tables."""
        daily.roll_back(self._warehouse, self._options.day)
        self._print(daily.summarize_day(self._warehouse, self._options.day))

    def partition_events(self) -> None:
        """Add the sources' events to a log with a folder per day, of which loads read only one."""
        target = Warehouse(self._spark, self._options.target)
        store_events_by_day(self._sources["web_events"], target)

    def seed(self) -> None:
        """Build one model as of a period from the sources, so that loads can follow."""
        self._load.seed(self._options.period)

    def load(self) -> None:
        """Load one period into one model, or load it again."""
        self._load.load(self._options.period)

    def catch_up(self) -> None:
        """Load the periods that one model lacks, through the given one."""
        self._load.catch_up(self._options.period)

    def backfill(self) -> None:
        """Build a range of snapshots of a dimension or date list in one job."""
        self._load.backfill(self._options.period, self._options.first)

    def facts(self) -> None:
        """Rebuild the game fact table."""
        load_game_facts(self._sources, self._warehouse)

    def restate(self) -> None:
        """Restate a dimension and its type 2 history for a period whose rows came late."""
        load, options = self._load, self._options
        load.dimension.backfill(options.as_of, first=options.period)
        self._print(load.restate(options.period, options.as_of))

    def restate_credits(self) -> None:
        """Apply late and corrected film credits to the actor snapshots and their history."""
        self._print(
            restate_credits(self._sources, self._warehouse, self._options.as_of)
        )

    def repair(self) -> None:
        """Take late events into the five core activity tables, as of their latest day."""
        warehouse = self._warehouse
        day = self._options.day
        since = self._options.since
        events = (
            warehouse.table(web.LATE_EVENTS).read()
            if self._options.from_stream
            else None
        )
        self._print(late.repair_activity(self._sources, warehouse, day, since, events))

    def stream(self) -> None:
        """Run a streaming job on the Parquet files that land in a folder."""
        warehouse = self._warehouse
        options = self._options

        def landing(source: str) -> DataFrame:
            return stream_source(
                self._spark, options.landing, source, options.files_per_batch
            )

        match options.job:
            case "distinct-hits":
                writer = web.distinct_hits(landing("web_events"), warehouse)
            case "user-activity":
                writer = web.user_activity(landing("web_events"), warehouse)
            case "host-arrays":
                writer = web.host_arrays(landing("web_events"), warehouse)
            case "browser-activity":
                devices = self._sources["devices"]
                writer = web.browser_activity(landing("web_events"), devices, warehouse)
            case "game-facts":
                games = self._sources["games"]
                writer = sports.game_facts(landing("game_details"), games, warehouse)
            case "player-history":
                writer = sports.player_history(
                    landing("player_seasons"), warehouse, options.as_of
                )
        trigger = (
            {"processingTime": options.every}
            if options.every
            else {"availableNow": True}
        )
        writer.trigger(**trigger).start().awaitTermination()

    def audit(self) -> None:
        """Profile the sources, write out their offending keys and count the rows loads lose."""
        self._print(quality.source_profile(self._sources))
        self._print(audit_keys(self._sources, self._warehouse))
        self._print(quality.row_validation_counts(self._sources))

    def show(self) -> None:
        """Print rows of a stored table, optionally only those with the given column values."""
        rows = catalog.get_table(self._options.table, self._warehouse).read()
        for condition in self._options.conditions:
            column, _, text = condition.partition("=")
            (field,) = rows.select(column).schema
            rows = lookup(rows, **{column: lit(text).cast(field.dataType)})
        self._print(rows)

    def report(self) -> None:
        """Answer from the stored tables alone, and print the result or write it to a new folder."""
        report, _ = stored.REPORTS[self._options.report]
        self._output(report(self._warehouse, self._options.period))

    def lookup(self) -> None:
        """Print one player's or actor's stored rows, period by period."""
        table = self._options.table
        name = self._options.name
        period = self._options.period
        rows = stored.read_entity_rows(self._warehouse, table, name, period)
        self._print(rows.orderBy(*catalog.TABLES[table].partition_by))

    def query(self) -> None:
        """Run a self-contained query, and print its result or write it to a new folder."""
        self._output(QUERIES[self._options.name](self._spark, self._options.sources))

    @property
    def _sources(self) -> Sources:
        return Sources(self._spark, self._options.sources)

    @property
    def _warehouse(self) -> Warehouse:
        options = self._options
        bucketing = (
            Bucketing(options.database, options.buckets) if options.buckets else None
        )
        return Warehouse(self._spark, options.warehouse, bucketing)

    @property
    def _load(self) -> catalog.Loader:
        return catalog.get_loader(self._options.model, self._sources, self._warehouse)

    def _output(self, rows: DataFrame) -> None:
        if self._options.output:
            rows.write.parquet(self._options.output)
        else:
            self._print(rows)

    def _print(self, rows: DataFrame) -> None:
        rows.show(self._options.rows, truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = date.fromisoformat

    def command(
        run: Callable, sources: bool = True, warehouse: bool = True
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        if sources:
            added.add_argument(
                "--sources", required=True, help="folder of the raw sources"
            )
        if warehouse:
            added.add_argument(
                "--warehouse", required=True, help="folder of the tables"
            )
            added.add_argument(
                "--buckets", type=int, help="bucket the tables by entity"
            )
            added.add_argument(
                "--database", default="default", help="where buckets are registered"
            )
        return added

    def model_command(run: Callable, models: Sequence[str]) -> ArgumentParser:
        added = command(run)
        added.add_argument("model", choices=models)
        added.add_argument(
            "period", type=periods.parse, help="a year, or a day as YYYY-MM-DD"
        )
        return added

    added = command(Commands.rebuild)
    added.add_argument("run_name", help="a new name starts over")
    added.add_argument(
        "--season", type=int, help="last season to cover; by default all"
    )
    added.add_argument(
        "--film-year", type=int, help="last film year to cover; by default all"
    )
    added.add_argument(
        "--day", type=day, help="last event day to cover; by default all"
    )

    command(Commands.daily).add_argument("day", type=day)

    added = command(Commands.reload)
    added.add_argument("first", type=day)
    added.add_argument("last", type=day, help="the latest loaded day")

    command(Commands.deliver).add_argument(
        "delivery", help="Parquet file or folder of events"
    )
    command(Commands.roll_back, sources=False).add_argument("day", type=day)

    added = command(Commands.partition_events, warehouse=False)
    added.add_argument("target", help="a warehouse or source folder")

    command(Commands.facts)
    for run in (Commands.seed, Commands.load, Commands.catch_up):
        model_command(run, list(catalog.MODELS))

    added = model_command(Commands.backfill, list(catalog.CUMULATIVE_MODELS))
    added.add_argument(
        "--first", type=periods.parse, help="by default the earliest period"
    )

    added = model_command(Commands.restate, list(catalog.HISTORY_MODELS))
    added.add_argument(
        "--as-of", type=int, required=True, help="the stored history to restate"
    )

    added = command(Commands.restate_credits)
    added.add_argument(
        "--as-of", type=int, required=True, help="the stored history to restate"
    )

    added = command(Commands.repair)
    added.add_argument("day", type=day)
    added.add_argument(
        "--since", type=day, required=True, help="earliest event day to look at"
    )
    added.add_argument(
        "--from-stream", action="store_true", help="use the stream's late_events"
    )

    added = command(Commands.stream)
    web_jobs = ["distinct-hits", "user-activity", "host-arrays", "browser-activity"]
    added.add_argument("job", choices=[*web_jobs, "game-facts", "player-history"])
    added.add_argument("landing", help="folder in which the files arrive")
    added.add_argument("--files-per-batch", type=int, default=1000)
    added.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    added.add_argument(
        "--as-of", type=int, default=date.today().year, help="history's season"
    )

    command(Commands.audit)

    added = command(Commands.show, sources=False)
    added.add_argument("table", choices=list(catalog.TABLES))
    added.add_argument("conditions", nargs="*", metavar="column=value")

    added = command(Commands.report, sources=False)
    added.add_argument("report", choices=list(stored.REPORTS))
    added.add_argument(
        "period", type=periods.parse, help="a year, or a day as YYYY-MM-DD"
    )
    added.add_argument("--output", help="folder for the result as Parquet")

    added = command(Commands.lookup, sources=False)
    added.add_argument("table", choices=list(catalog.DIMENSION_MODELS))
    added.add_argument("name")
    added.add_argument("--period", type=int, help="by default all stored ones")

    added = command(Commands.query, warehouse=False)
    added.add_argument(
        "name", choices=list(QUERIES), metavar="name", help=", ".join(QUERIES)
    )
    added.add_argument("--output", help="folder for the result as Parquet")
    return parser
