from tallyhouse.models.games import GAME_FACTS, REJECTED_LINES, build_game_facts
from tallyhouse.plans.facts import load_game_facts
from tests.samples import make_game, january, make_box_score_line, make_sources
from tests.support import assert_same_rows, rows


def test_rejected_lines_are_quarantined_with_reason(spark, warehouse):
    games = [make_game(1, january(1)), make_game(2, january(1)), make_game(3, None)]
    box_score_lines = [
        make_box_score_line(1, 1, 10, fgm=None, pts=1),
        make_box_score_line(1, 1, 10, fgm=4, pts=9),
        make_box_score_line(2, 1, 10),
        make_box_score_line(2, 1, 11),
        make_box_score_line(3, 1, 10),
        make_box_score_line(1, None, 10),
        make_box_score_line(1, 1, None),
        make_box_score_line(9, 1, 10),
    ]
    load_game_facts(
        make_sources(spark, games=games, game_details=box_score_lines), warehouse
    )

    facts_df = warehouse.table(GAME_FACTS).read()
    assert rows(facts_df, "source_game_id", "dim_player_id", "m_fgm", "m_pts") == [
        (1, 10, 4, 9),
        (2, 11, None, None),
    ]
    assert rows(warehouse.table(REJECTED_LINES).read(), "game_id", "reason") == [
        (1, "no_player"),
        (1, "no_team"),
        (2, "second_game"),
        (3, "no_date"),
        (9, "unknown_game"),
    ]


def test_reload_clears_quarantine_when_missing_game_arrives(spark, warehouse):
    for games, rejected_count in (([], 1), ([make_game(1, january(1))], 0)):
        load_game_facts(
            make_sources(
                spark, games=games, game_details=[make_box_score_line(1, 1, 10)]
            ),
            warehouse,
        )
        assert warehouse.table(REJECTED_LINES).read().count() == rejected_count
        assert warehouse.table(GAME_FACTS).read().count() == 1 - rejected_count


def test_input_order_and_duplicates_do_not_affect_fact_table(awkward, warehouse):
    details_df = awkward["game_details"]
    load_game_facts(
        awkward.replacing(game_details=details_df.union(details_df).repartition(5)),
        warehouse,
    )
    assert_same_rows(
        warehouse.table(GAME_FACTS).read(),
        build_game_facts(details_df, awkward["games"]),
    )


def test_column_pruning_does_not_affect_remaining_columns(awkward):
    details_df = awkward["game_details"]
    games_df = awkward["games"]
    pruned_df = build_game_facts(details_df, games_df, last_needed="source_comment")
    assert not [column for column in pruned_df.columns if column.startswith("m_")]
    assert_same_rows(build_game_facts(details_df, games_df), pruned_df)
