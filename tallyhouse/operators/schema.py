"""Schema casting and validation. Columns are matched by name, not by position."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exists, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.sql import quoted

Parsers = Mapping[str, Callable[[Column], Column]]


class _CastResult(NamedTuple):
    value: Column
    failed: Column


def require_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in schema order. Raise `SchemaMismatch` if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"but is declared as {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    return df.selectExpr(*map(quoted, schema.names))


def conform(
    df: DataFrame,
    schema: StructType,
    parsers: Parsers | None = None,
    flag_col: str = "cast_failed",
) -> DataFrame:
    """Cast `df` to a nested schema without dropping rows.

    A value that cannot be cast becomes null and sets the added `flag_col`. Undeclared columns and
    fields are dropped; missing ones raise `SchemaMismatch`. `parsers` maps dotted field paths to
    custom parsers for scalar values, which run before the cast.
    """
    results = _cast_fields(df, df.schema, schema, "", parsers or {})
    any_failed = reduce(or_, (result.failed for result in results))
    return df.select(*(result.value for result in results), any_failed.alias(flag_col))


def _cast_fields(
    parent: DataFrame | Column,
    actual: StructType,
    expected: StructType,
    prefix: str,
    parsers: Parsers,
) -> list[_CastResult]:
    results = []
    for field in expected:
        name, path = field.name, prefix + field.name
        if name not in actual.names:
            raise SchemaMismatch(f"{path} is missing")
        value, failed = _cast_value(
            parent[name], actual[name].dataType, field.dataType, path, parsers
        )
        results.append(_CastResult(value.alias(name), failed))
    return results


def _cast_value(
    value: Column, actual: DataType, expected: DataType, path: str, parsers: Parsers
) -> _CastResult:
    if isinstance(expected, StructType | ArrayType) and type(actual) is not type(
        expected
    ):
        raise SchemaMismatch(
            f"{path} is {actual.simpleString()}, but is declared as {expected.simpleString()}"
        )
    if isinstance(expected, StructType):
        results = _cast_fields(value, actual, expected, f"{path}.", parsers)
        return _CastResult(
            when(value.isNotNull(), struct(*(result.value for result in results))),
            reduce(or_, (result.failed for result in results)),
        )
    if isinstance(expected, ArrayType):

        def cast_element(element: Column) -> _CastResult:
            return _cast_value(
                element, actual.elementType, expected.elementType, path, parsers
            )

        return _CastResult(
            transform(value, lambda element: cast_element(element).value),
            value.isNotNull()
            & exists(value, lambda element: cast_element(element).failed),
        )
    converted = (parsers[path](value) if path in parsers else value).try_cast(expected)
    return _CastResult(converted, value.isNotNull() & converted.isNull())
