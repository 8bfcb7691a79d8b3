"""Key and allowed-value constraints, checked in the query plan since Parquet cannot enforce them.

A checked DataFrame returns the same rows but fails on the first violation. When applied before a
write, the check validates every row before it is written, without an extra pass over the data.
A violation aborts the write before anything is published.

Rules map a violation name to the SQL predicate that detects it.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.sql import format_column_list, literal, quoted

ConstraintRules = Mapping[str, str]

_ERROR_PREFIX = "Constraint violated: "


def build_key_rules(key_cols: Sequence[str]) -> ConstraintRules:
    """Build not-null and uniqueness rules for a key.

    Rows already partitioned by a subset of the key columns are not shuffled again. The output is
    sorted by key within each task, which also gives the written files narrow min/max ranges.
    """
    return {
        "incomplete key": " OR ".join(
            f"{quoted(column)} IS NULL" for column in key_cols
        ),
        "repeated key": f"count(*) OVER (PARTITION BY {format_column_list(key_cols)}) > 1",
    }


def build_label_rules(labels: Mapping[str, Sequence[str]]) -> ConstraintRules:
    """Build rules that restrict each given column to its allowed labels or null."""
    return {
        f"unknown {column}": _not_in_sql(quoted(column), allowed)
        for column, allowed in labels.items()
    }


def enforce_constraints(
    df: DataFrame, rules: ConstraintRules, error_cols: Sequence[str]
) -> DataFrame:
    """Add a lazy check that fails on a violation, reporting the rule name and `error_cols`."""
    if not rules:
        return df
    cases = " ".join(
        f"WHEN {predicate} THEN {literal(name)}" for name, predicate in rules.items()
    )
    values = f"to_json(struct({format_column_list(error_cols)}), map('ignoreNullFields', 'false'))"
    # spark_partition_id() also makes the filter nondeterministic, which stops Spark from pushing
    # it down to rows that a join or another filter would have removed.
    message = f"concat('{_ERROR_PREFIX}', _problem, ' ', {values}, ' in task ', spark_partition_id())"
    return (
        df.selectExpr("*", f"CASE {cases} END AS _problem")
        .filter(f"if(_problem IS NULL, true, raise_error({message}) IS NULL)")
        .drop("_problem")
    )


@contextmanager
def reporting_violations(subject: str) -> Iterator[None]:
    """Re-raise constraint check failures as `ConstraintViolation`, prefixed with `subject`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation = re.search(
            rf"\[USER_RAISED_EXCEPTION\] {_ERROR_PREFIX}(.*\}})", str(error)
        )
        if violation is None:
            raise
        raise ConstraintViolation(f"{subject}: {violation[1]}") from error


def _not_in_sql(column: str, allowed: Sequence[str]) -> str:
    if not allowed:
        return f"{column} IS NOT NULL"
    return f"{column} NOT IN ({', '.join(map(literal, allowed))})"
