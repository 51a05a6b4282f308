"""Convert between DataFrames, Arrow batches and flat NumPy arrays in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per batch. A kernel's intermediate arrays are many times larger.
BATCH_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_NUM_SLABS = 256

Batches = Iterable[pa.RecordBatch]


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaning the text with :func:`sanitize_text`."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text()).toDF(
        "doc_id", "text"
    )


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``. The kernel must yield columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            if len(columns) and len(columns[0]):
                fields = zip(columns, arrow_schema.types, strict=True)
                arrays = [pa.array(values, arrow_type) for values, arrow_type in fields]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_kernel, spark_schema)


def sum_arrays(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    shuffle_dtype: type = np.float64,
) -> np.ndarray:
    """Aggregate text batches into a fixed-shape array that ``add_batch`` updates in place.

    Each task computes one partial sum. These are split into slices (slabs) and reduced across the
    cluster, so the driver collects only the final total, regardless of the number of tasks.
    """

    def sum_partition(batches: Batches):
        total = np.zeros(shape)
        for batch in rebatch_by_bytes(batches):
            add_batch(total, batch)
        slabs = enumerate(
            np.array_split(total.ravel().astype(shuffle_dtype, copy=False), _NUM_SLABS)
        )
        yield rows_to_columns(
            (slab_id, slab.tobytes()) for slab_id, slab in slabs if slab.any()
        )

    def merge_partial_sums(batches: Batches):
        totals = {}
        for batch in batches:
            for slab_id, slab in zip(batch["slab"].to_pylist(), batch["sums"]):
                sums = np.frombuffer(slab.as_buffer(), shuffle_dtype).astype(float)
                totals[slab_id] = totals.get(slab_id, 0) + sums
        yield rows_to_columns(
            (slab_id, slab.tobytes()) for slab_id, slab in totals.items()
        )

    schema = "slab int, sums binary"
    partial_sums = map_batches(df, sum_partition, schema).repartition("slab")
    total = np.zeros(shape)
    slabs = np.array_split(total.ravel(), _NUM_SLABS)
    for slab_id, sums in map_batches(
        partial_sums, merge_partial_sums, schema
    ).collect():
        slabs[slab_id][:] = np.frombuffer(sums)
    return total


def rows_to_columns(rows: Iterable[Sequence]) -> list[tuple]:
    """Transpose rows into columns for a kernel to yield."""
    return list(zip(*rows))


def balanced_ranges(sizes: Sequence[int], budget: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges with a total size of about ``budget`` each.

    A range may exceed the budget, but by less than the size of its last item.
    """
    offsets = sizes_to_offsets(sizes)
    starts = np.flatnonzero(np.diff(offsets[:-1] // budget, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def byte_ranges(
    values: pa.Array, budget: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Compute :func:`balanced_ranges` for a string or binary array by byte length."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return balanced_ranges(sizes + _ROW_OVERHEAD_BYTES, budget)


def rebatch_by_bytes(
    batches: Batches, col_name: str = "text", budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``budget`` bytes of one column, whatever the row count."""
    for batch in batches:
        for start, end in byte_ranges(batch[col_name], budget):
            yield batch[start:end]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the array's data buffer and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )
