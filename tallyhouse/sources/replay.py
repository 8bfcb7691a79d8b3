"""Replay a stored source through a streaming job to backfill its tables or test a restart."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile,
    pmod,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.raw import Sources, stream_source
from tallyhouse.sources.warehouse import Warehouse


def replay(
    sources: Sources,
    name: str,
    warehouse: Warehouse,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Run `job` on a file stream of the entire source `name`, in about `num_batches` batches.

    The job processes all chunks of the source except the last, then stops. Once the last chunk
    lands, the job restarts and resumes from its checkpoint.
    """
    fs, df = warehouse.files, sources[name]
    replay_dir = fs.temporary_folder(warehouse.path("replays"))
    staging_dir = f"{replay_dir}/waiting"
    landing_dir = f"{replay_dir}/landing"
    df.withColumn("part", _replay_chunk_id(df, num_batches)).write.partitionBy(
        "part"
    ).parquet(staging_dir)

    chunk_dirs = fs.glob(f"{staging_dir}/part=*")
    files_per_batch = math.ceil(
        len(fs.glob(f"{staging_dir}/*/*.parquet")) / num_batches
    )
    for run_chunks in filter(None, (chunk_dirs[:-1], chunk_dirs[-1:])):
        for chunk_dir in run_chunks:
            fs.move(chunk_dir, f"{landing_dir}/{posixpath.basename(chunk_dir)}")
        stream = stream_source(warehouse.spark, landing_dir, name, files_per_batch)
        job(stream).trigger(availableNow=True).start().awaitTermination()


def _replay_chunk_id(df: DataFrame, num_chunks: int) -> Column:
    """Assign rows to similarly sized chunks, by arrival time if available and otherwise by hash."""
    if "received_at" not in df.columns:
        return pmod(xxhash64(*df.columns), lit(num_chunks))
    hour = unix_date(to_date("received_at")) * 24 + F.hour("received_at")
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    hourly_counts = df.groupBy(hour.alias("hour")).count()
    upper_bounds = hourly_counts.agg(
        percentile("hour", quantiles, col("count"))
    ).scalar()
    return sum((hour > upper_bounds[i]).cast("int") for i in range(num_chunks))
