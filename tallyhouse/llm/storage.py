"""What outlives an application: fitted models and the results of finished stages.

Both are Parquet, on any file system that Spark can reach. Nothing is ever overwritten.
"""

import io
import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64, zeroifnull

from tallyhouse.sources.files import Files

# An array is stored as rows of at most this size, so that each fits into a task's message.
PIECE_BYTES = 4 << 20


def save_arrays(
    spark: SparkSession, folder: str, kind: type, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write the named arrays of a model of class `kind` to a new folder, in numpy's own format."""

    def pieces() -> Iterator[pa.RecordBatch]:
        for name, values in arrays.items():
            np.save(stored := io.BytesIO(), values, allow_pickle=False)
            for start in range(0, stored.tell(), PIECE_BYTES):
                data = bytes(stored.getbuffer()[start : start + PIECE_BYTES])
                row = {
                    "kind": kind.__name__,
                    "name": name,
                    "start": start,
                    "data": data,
                }
                yield pa.RecordBatch.from_pylist([row])

    spark.createDataFrame(pa.Table.from_batches(pieces())).write.parquet(folder)


def load_arrays(spark: SparkSession, folder: str, kind: type) -> dict[str, np.ndarray]:
    """The arrays that `save_arrays` wrote. Refuses a folder that holds anything else."""
    rows = spark.read.parquet(folder)
    if (
        "kind" not in rows.columns
        or rows.filter(col("kind") == kind.__name__).isEmpty()
    ):
        raise ValueError(f"{folder} holds no {kind.__name__}")
    pieces = rows.toArrow()
    stored = defaultdict(io.BytesIO)
    for name, start, data in zip(
        pieces["name"].to_pylist(), pieces["start"], pieces["data"]
    ):
        stored[name].seek(start.as_py())
        stored[name].write(data.as_buffer())
    return {name: np.load(io.BytesIO(data.getvalue())) for name, data in stored.items()}


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """The table in `folder`, which is first made by `compute` if it is not there.

    It is written aside and moved in when complete, so a failed attempt never counts as finished.
    """
    files = Files(spark, folder)
    if not files.exists(folder):
        unfinished = f"{files.temporary_folder(posixpath.dirname(folder))}/rows"
        compute().write.parquet(unfinished)
        files.move(unfinished, folder)
    return spark.read.parquet(folder)


def fingerprint_input_files(rows: DataFrame) -> str:
    """A name that changes with the path, size or time of any file from which `rows` come."""
    origin = rows.metadataColumn("_metadata")
    file = xxhash64(
        origin["file_path"], origin["file_size"], origin["file_modification_time"]
    )
    files = rows.select(file.alias("file")).distinct()
    return files.agg(F.hex(zeroifnull(bit_xor("file")))).first()[0]
