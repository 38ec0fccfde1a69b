"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quarterbook import storage
from quarterbook.llm import arrays

# Process text in slices (slabs) small enough for the intermediate arrays to fit in the CPU cache.
SLAB_BYTES = 256 * 1024
# Fixed overhead added to each row's size, which also caps the number of rows per slice.
ROW_BYTES = 64

_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame, step: Callable[..., Iterator[pa.RecordBatch]], schema: str, **kwargs
) -> DataFrame:
    """Apply ``step`` using ``mapInArrow``, forwarding ``kwargs``, which must all be bounded in size."""
    distribute_package(df.sparkSession)
    bound_step = partial(step, **kwargs)
    bound_step.__name__ = step.__name__
    return df.mapInArrow(bound_step, schema)


def distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = storage.__package__
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = storage.resolve_output_folder(spark, None, package) + ".zip"
    storage.create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def slabs(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLAB_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of data in ``column``. Oversized values are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in arrays.chunk_bounds(row_sizes, target_bytes):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``column`` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(arrays.find_runs(batch[column].to_numpy())[0][-1])
        if last_group_start or buffered and buffered[0][column][0] != batch[column][0]:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
