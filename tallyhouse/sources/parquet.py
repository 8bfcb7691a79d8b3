"""Reader helpers that use the Parquet Java library bundled with Spark."""

from contextlib import closing
from datetime import date

from pyspark.sql import SparkSession

_MILLISECONDS_PER_DAY = 86_400_000


def read_column_types(spark: SparkSession, file_uri: str) -> dict[str, str]:
    """Read each column's type declaration from the file footer without starting a Spark job."""
    jvm = spark._jvm
    parquet = jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        schema = reader.getFileMetaData().getSchema()
        fields = map(schema.getType, range(schema.getFieldCount()))
        return {field.getName().lower(): field.toString() for field in fields}


def day_range_options(
    spark: SparkSession, column: str, first: date, last: date
) -> dict[str, str]:
    """Build reader options that prune row groups and pages outside the dates `first` to `last`.

    Spark does not push down predicates on TIMESTAMP_NTZ columns, so this one is passed to Parquet
    directly. It supports an INT64 `column` in milliseconds or microseconds and does not filter
    individual rows. Any predicate that Spark does push down overrides it.
    """
    jvm = spark._jvm
    filters = jvm.org.apache.parquet.filter2.predicate.FilterApi
    and_ = getattr(filters, "and")
    or_ = getattr(filters, "or")
    ts_column = filters.longColumn(column)

    def build_predicate(units_per_day: int) -> object:
        start, end = (
            (day - date(1970, 1, 1)).days * units_per_day for day in (first, last)
        )
        return and_(
            filters.gtEq(ts_column, _widen_to_long(start, -1)),
            filters.lt(ts_column, _widen_to_long(end + units_per_day, 1)),
        )

    hadoop_conf = jvm.org.apache.hadoop.conf.Configuration(False)
    predicate = or_(
        build_predicate(_MILLISECONDS_PER_DAY),
        build_predicate(1000 * _MILLISECONDS_PER_DAY),
    )
    jvm.org.apache.parquet.hadoop.ParquetInputFormat.setFilterPredicate(
        hadoop_conf, predicate
    )
    return {entry.getKey(): entry.getValue() for entry in hadoop_conf.iterator()}


def _widen_to_long(bound: int, direction: int) -> int:
    """Widen a bound near the epoch so that Py4J passes it to Java as a long rather than an int."""
    return bound if abs(bound) >= 2**32 else direction * 2**32
