"""Batch loads for the game fact table and its monthly aggregate."""

import logging

from pyspark.sql import DataFrame

from tallyhouse.models import games
from tallyhouse.session import cached, run_together
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_game_facts(sources: Sources, warehouse: Warehouse) -> None:
    """Rebuild the fact table and quarantine invalid box-score lines with a rejection reason."""
    game_details = sources["game_details"]
    game_headers = sources["games"]

    def write_facts() -> None:
        warehouse.table(games.GAME_FACTS).replace(
            games.build_game_facts(game_details, game_headers)
        )

    def write_rejects() -> None:
        with cached(
            games.find_rejected_keys(game_details, game_headers)
        ) as rejected_keys:
            # count() materializes the cache, so Spark knows its size and can broadcast a small
            # key set instead of shuffling every line.
            log.info("Rejecting %d box-score lines", rejected_keys.count())
            warehouse.table(games.REJECTED_LINES).replace(
                games.get_rejected_lines(game_details, rejected_keys)
            )

    run_together(warehouse.spark, [write_facts, write_rejects])


def load_player_months(facts: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the players' month arrays from game facts, partitioned by month."""
    warehouse.table(games.PLAYER_MONTHS).replace(games.build_player_month_arrays(facts))
