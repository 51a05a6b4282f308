"""Find the earliest document with the same hash for each of a large number of hashed word spans.

Most hashes occur only once, and shuffling a row costs far more than checking it for duplicates.
Spans are therefore bucketed by hash prefix and shuffled as packed binary payloads, and only shared
spans are expanded into rows.

To handle skew, a hash that is a hot key within a chunk sends only its earliest and latest spans to
its own bucket, as delegates. The rest are salted across buckets and get their source by joining
with the delegates' results, a join that Spark can split across tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    map_batches,
    sizes_to_offsets,
)
from pumphouse.llm.tiles import map_groups
from pumphouse.llm.words import mix64
from pumphouse.sources.scratch import materialise

_SPAN_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("hash", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("role", "i1"),
    ]
)
_SCHEMA = "doc_id long, hash long, start int, end int, role byte, source_id long, source_start int"
_SOURCE_COLUMNS = ["source_id", "source_start"]
_DELEGATE, _SCATTERED = 1, 2
# Approximate number of spans that a task packs at a time.
_CHUNK_STRETCHES = 1 << 19
# Target corpus bytes per bucket. The bucket id's bit width is clamped to the range below.
_BUCKET_BYTES = 1 << 20
_MIN_BITS, _MAX_BITS = 11, 24


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    run_starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return run_starts, np.diff(run_starts, append=len(values))


def _iter_record_chunks(
    column_batches: Iterable[Sequence], size: int
) -> Iterator[np.ndarray]:
    """Convert a kernel's columns to records, yielding a chunk once ``size`` are buffered."""
    buffer, n_buffered = [], 0
    for columns in column_batches:
        spans = np.zeros(len(columns[0]), _SPAN_DTYPE)
        for name, column in zip(_SPAN_DTYPE.names, columns):
            spans[name] = column
        buffer.append(spans.view(np.uint8))
        if (n_buffered := n_buffered + len(spans)) >= size:
            yield np.concatenate(buffer).view(_SPAN_DTYPE)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer).view(_SPAN_DTYPE)


def _pack_buckets(
    chunk: np.ndarray, bucket_bits: int, skew_threshold: int
) -> tuple[np.ndarray, pa.Array]:
    """Return bucket ids and the serialised spans routed to each, salting hot keys."""
    chunk = chunk.take(np.argsort(chunk["hash"]))
    shuffle_keys = chunk["hash"].astype(np.uint64)
    run_starts, sizes = _find_runs(shuffle_keys)
    is_hot_key = sizes > skew_threshold
    hot_idx = np.flatnonzero(np.repeat(is_hot_key, sizes))
    hot_spans = chunk.take(hot_idx)
    chunk[hot_idx] = hot_spans.take(
        np.lexsort([hot_spans["start"], hot_spans["doc_id"], hot_spans["hash"]])
    )
    chunk["role"][hot_idx] = _SCATTERED
    chunk["role"][
        np.stack([run_starts, run_starts + sizes - 1])[:, is_hot_key]
    ] = _DELEGATE
    salted_idx = np.flatnonzero(chunk["role"] == _SCATTERED)
    shuffle_keys[salted_idx] = mix64(
        shuffle_keys[salted_idx], int(chunk["doc_id"].min())
    )
    buckets = (shuffle_keys >> 64 - bucket_bits).astype(np.int32)
    run_starts, sizes = _find_runs(buckets)
    buffers = map(
        pa.py_buffer, [sizes_to_offsets(sizes) * chunk.itemsize, chunk.view(np.uint8)]
    )
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(run_starts), [None, *buffers]
    )
    return buckets[run_starts], payloads.cast(pa.binary())


def _resolve_bucket_sources(batches: Batches):
    """Yield shared spans with their source, plus all salted spans. Expects complete buckets."""
    for batch in batches:
        spans = get_bytes_and_offsets(batch["parcel"])[0].view(_SPAN_DTYPE)
        spans = spans.take(np.argsort(spans["hash"]))
        run_starts, sizes = _find_runs(spans["hash"])
        doc_ids = spans["doc_id"]
        source_ids = np.minimum.reduceat(doc_ids, run_starts).repeat(sizes)
        starts = np.where(doc_ids == source_ids, spans["start"], np.iinfo(np.int32).max)
        source_starts = np.minimum.reduceat(starts, run_starts).repeat(sizes)
        is_shared = source_ids < np.maximum.reduceat(doc_ids, run_starts).repeat(sizes)
        output_idx = np.flatnonzero(is_shared | (spans["role"] == _SCATTERED))
        columns = [
            *(spans[name] for name in _SPAN_DTYPE.names),
            source_ids,
            source_starts,
        ]
        yield [column[output_idx] for column in columns]


def find_shared_spans(
    documents: DataFrame,
    kernel: Callable[[Batches], Iterable[Sequence]],
    corpus_bytes: int,
) -> DataFrame:
    """Return the spans whose hash occurs in multiple documents, with its earliest occurrence.

    The kernel receives each document once, as one row, and yields ``doc_id``, ``hash``, ``start``
    and ``end``. The result adds ``source_id`` and ``source_start``. ``corpus_bytes`` can be an
    estimate, since it only determines the number of buckets.
    """
    bucket_bits = min(
        max((corpus_bytes // _BUCKET_BYTES).bit_length(), _MIN_BITS), _MAX_BITS
    )
    size = _CHUNK_STRETCHES
    # Cap a hash's spans in its bucket at the chunk's average bucket size, or at its two delegates.
    skew_threshold = max(size >> bucket_bits, 2)

    def pack_partition(batches: Batches):
        return (
            _pack_buckets(chunk, bucket_bits, skew_threshold)
            for chunk in _iter_record_chunks(kernel(batches), size)
        )

    # A retried task must produce the same chunks, or it would route some spans to other buckets.
    sorted_docs = documents.sortWithinPartitions("doc_id")
    payloads = map_batches(sorted_docs, pack_partition, "bucket int, parcel binary")
    spans = materialise(
        map_groups(payloads, ["bucket"], _resolve_bucket_sources, _SCHEMA),
        "shared-hashes",
    )
    delegates = spans.filter(F.col("role") == _DELEGATE)
    resolved = spans.filter(F.col("role") != _SCATTERED).drop("role")
    if delegates.isEmpty():
        return resolved
    hot_key_sources = materialise(
        delegates.select("hash", *_SOURCE_COLUMNS).distinct(), "crowded-hashes"
    )
    salted = spans.filter(F.col("role") == _SCATTERED).drop("role", *_SOURCE_COLUMNS)
    return resolved.unionByName(
        materialise(salted.join(hot_key_sources, "hash"), "shared-hashes")
    )
