"""Mix sources into one training order with time-varying weights. Runs entirely in the JVM.

A source's schedule lists its weight at evenly spaced times from the start of training (0) to the
end (1), with linear interpolation in between. The schedule's integral sets the source's target
size, and its cumulative integral gives how much of that target is due at any time. Each source's
documents are shuffled and repeated as needed to meet the target. A document's position is the time
at which cumulative demand reaches its midpoint, so sorting all documents by position satisfies
every schedule at once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    column,
    get_shuffle_partitions,
    make_unique_column_name,
)
from tallyhouse.sources.files import staged


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S++")), lit(0)).cast("long")


@dataclass(frozen=True)
class Curriculum:
    """A training mixture of `budget` times the corpus size, sampled according to `schedules`.

    `schedules` has one row per source, with a nullable `source` name and a `weights` array of two
    or more numbers. No source is used more than `max_repeats` times; any shortfall is redistributed
    to the other sources by weight. Documents are never split, so each source's sampled size differs
    from its target by at most half its largest document. The same `seed` gives the same mixture.

    Sources without a schedule are excluded. If a source has several, the greatest `weights` array
    is used. Null or negative weights and sizes are treated as 0, and documents of size 0 are never
    sampled. Duplicate rows and rows with null ids are treated like any other document.
    """

    schedules: DataFrame
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"

    def plan(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return `docs` with `size`, `source_size`, `target`, `taken` and `positions` added.

        `positions` holds the time of each occurrence of the document, and `taken` is its total size
        across them. Rows are range-sorted by first occurrence, with unsampled rows last. The output
        columns overwrite input columns with the same names.
        """
        planned, plan_col = self._placed(docs, size)
        plan = col(plan_col)
        ordered = planned.orderBy(
            get(plan["positions"], 0).asc_nulls_last(), column(self.key)
        )
        fields = planned.schema[plan_col].dataType.names
        return ordered.withColumns({field: plan[field] for field in fields}).drop(
            plan_col
        )

    def mix(
        self, docs: DataFrame, size: Column, position: str = "position"
    ) -> DataFrame:
        """Return one row per document occurrence, range-sorted by its time in column `position`."""
        planned, plan_col = self._placed(docs, size)
        exploded = planned.withColumn(
            position, explode(col(plan_col)["positions"])
        ).drop(plan_col)
        return exploded.orderBy(column(position), column(self.source), column(self.key))

    def _placed(self, docs: DataFrame, size: Column) -> tuple[DataFrame, str]:
        """Return `docs` with a struct column of each row's sampling plan, and the column's name."""
        work_col, bucket_col, stats_col = (
            make_unique_column_name(docs, prefix) for prefix in ("own", "cell", "share")
        )
        size = greatest(size.cast("long"), lit(0))
        # Bucket each source by hash range so that no window partition holds a whole source.
        shuffle_key = shiftrightunsigned(
            xxhash64(column(self.key), work_col, lit(self.seed)), 1
        )
        bucket_width = 2**63 // (8 * get_shuffle_partitions(docs)) + 1
        bucket_id = call_function("div", shuffle_key, lit(bucket_width))
        source_name = column(self.source).cast("string")
        df = docs.withColumn(work_col, size).withColumn(
            bucket_col, struct(source_name.alias("source"), bucket_id.alias("stretch"))
        )
        bucket_sizes = staged(
            df.groupBy(bucket_col).agg(F.sum(work_col)).toDF("cell", "size")
        )
        df = df.join(self._shares(bucket_sizes).toDF(bucket_col, stats_col), bucket_col)

        # Break ties on id and size with a hash of the full row.
        row_hash = xxhash64(struct(*map(column, docs.columns)).cast("string"))
        bucket_window = Window.partitionBy(bucket_col).orderBy(shuffle_key, row_hash)
        running_size = F.sum(work_col).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        midpoint = col(stats_col)["before"] + running_size - col(work_col) / 2
        df = df.withColumn(bucket_col, midpoint)
        plan = self._plan(col(work_col), col(bucket_col), col(stats_col))
        return df.withColumn(work_col, plan).drop(bucket_col, stats_col), work_col

    def _plan(self, size: Column, midpoint: Column, stats: Column) -> Column:
        """Build a document's plan from its `midpoint` offset within each pass over its source."""
        source_size = stats["source_size"]
        target = stats["target"]
        passes = ceil(try_divide(target - midpoint, source_size))
        num_repeats = when(size > 0, least(passes, lit(self.max_repeats))).otherwise(0)
        positions = transform(
            array_repeat(midpoint, num_repeats.cast("int")),
            lambda offset, epoch: _time_at_fraction(
                (offset + epoch * source_size) / target, stats
            ),
        )
        return struct(
            size.alias("size"),
            source_size.alias("source_size"),
            target.alias("target"),
            (size * num_repeats).alias("taken"),
            positions.alias("positions"),
        )

    def _shares(self, bucket_sizes: DataFrame) -> DataFrame:
        """Return each bucket with a struct of its source's stats and its start offset, `before`."""
        buckets = bucket_sizes.withColumn("origin", struct("cell.source"))
        source_window = Window.partitionBy("origin").orderBy("cell.stretch")
        sources = buckets.groupBy("origin").agg(F.sum("size").alias("source_size"))
        buckets = buckets.withColumn(
            "before", F.sum("size").over(source_window) - col("size")
        )
        stats = struct("before", "source_size", "target", "weights", "areas")
        return buckets.join(self._targets(sources), "origin").select("cell", stats)

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Add `weights`, their cumulative integrals `areas`, and the `target` size to `sources`.

        The unpartitioned windows process only one row per source. Targets are allocated by
        water-filling: each is a common level times the source's weight, capped at its capacity.
        Sources saturate in order of capacity / weight. Each possible number of saturated sources
        gives a candidate level, and the maximum is the correct one.
        """
        source_key = struct(col("source").cast("string").alias("source")).alias(
            "origin"
        )
        weights = transform("weights", lambda w: greatest(w.cast("double"), lit(0.0)))
        schedules = self.schedules.filter(F.size("weights") >= 2).groupBy(source_key)
        schedules = schedules.agg(F.max(weights).alias("weights"))
        sources = sources.join(schedules, "origin", "left").withColumn(
            "areas", _cumulative_areas("weights")
        )

        mean_weight = element_at("areas", -1) / (F.size("areas") - 1)
        weight = coalesce(mean_weight, lit(0.0))
        capacity = when(weight > 0, self.max_repeats * col("source_size")).otherwise(0)
        window = Window.orderBy(try_divide(capacity, weight), "origin")
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        full_window = window.rowsBetween(first, last)
        allocated = F.sum(capacity).over(window.rowsBetween(first, 0)) - capacity
        remaining_budget = (
            self.budget * F.sum("source_size").over(full_window) - allocated
        )
        level = try_divide(
            remaining_budget, F.sum(weight).over(window.rowsBetween(0, last))
        )
        target = least(capacity, weight * F.max("level").over(full_window))
        return sources.withColumn("level", level).withColumn("target", target)


def _cumulative_areas(weights_col: str) -> Column:
    """Return a schedule's cumulative trapezoidal integral at each point, with unit step size."""

    def area_up_to(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(weights_col, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (col(weights_col)[0] + weight) / 2

    return transform(weights_col, area_up_to)


def _time_at_fraction(fraction: Column, stats: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches `fraction` of its target."""
    weights, areas = stats["weights"], stats["areas"]
    num_steps = F.size(areas) - 1
    area = fraction * areas[num_steps]
    step = F.size(F.filter(F.slice(areas, 2, num_steps - 1), lambda x: x <= area))
    # Within a step the area is quadratic in time. This form of the root also handles zero slope.
    remainder = area - areas[step]
    start = weights[step]
    slope = weights[step + 1] - weights[step]
    end = sqrt(greatest(start * start + 2 * slope * remainder, lit(0.0)))
    return (
        step + coalesce(try_divide(2 * remainder, start + end), lit(0.0))
    ) / num_steps
