import pytest
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaMismatch
from tallyhouse.models.players import conform_seasons
from tallyhouse.operators.schema import conform
from tests.support import assert_same_rows, rows

DECLARED_SCHEMA = "id int, items array<struct<name:string,size:int>>"


def test_conform_resolves_nested_fields_by_name_and_flags_failed_casts(spark):
    df = spark.createDataFrame(
        [([("3", 0, "a")], 1), ([("big", 0, "b"), None], 2), (None, 3), ([], 2**40)],
        "items array<struct<size:string,extra:int,name:string>>, id bigint",
    )
    conformed = conform(df, StructType.fromDDL(DECLARED_SCHEMA))
    assert rows(conformed) == [
        (1, [("a", 3)], False),
        (2, [("b", None), None], True),
        (3, None, False),
        (None, [], True),
    ]
    assert dict(conformed.dtypes)["items"] == "array<struct<name:string,size:int>>"


@pytest.mark.parametrize(
    "actual, problem",
    [
        ("id int", "items is missing"),
        ("id int, items array<struct<name:string>>", "items.size is missing"),
        ("id int, items string", "items is string"),
    ],
)
def test_conform_rejects_incompatible_schema(spark, actual, problem):
    with pytest.raises(SchemaMismatch, match=problem):
        conform(spark.createDataFrame([], actual), StructType.fromDDL(DECLARED_SCHEMA))


def test_conform_seasons_ignores_column_order(awkward):
    seasons = awkward["player_seasons"]
    reordered = seasons.select(*reversed(seasons.columns))
    assert_same_rows(conform_seasons(reordered), conform_seasons(seasons))


def test_conform_seasons_rejects_missing_column(awkward):
    with pytest.raises(SchemaMismatch, match="origin.country is missing"):
        conform_seasons(awkward["player_seasons"].drop("country"))
