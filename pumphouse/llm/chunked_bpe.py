"""Byte-level BPE encoding with chunk deduplication across documents.

Texts are split by content-defined chunking with a rolling hash, so shared text yields identical
chunks regardless of its position. Each shared chunk is encoded once and its token ids are joined to
the other documents that contain it. A chunk boundary may fall inside a token, so the text around
each boundary is re-encoded until the ids exactly match those of the full text.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    BATCH_BYTES,
    Batches,
    rows_to_columns,
    get_bytes_and_offsets,
    map_batches,
    sizes_to_offsets,
    rebatch_by_bytes,
    select_texts,
)
from pumphouse.llm.tokenizer import ID_TYPE, ByteBpe, load_tokenizer, narrowest_id_type

# The gear hash maps each byte to a random value and shifts it out over the next 32 bytes.
_GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)
_WINDOW_BYTES = 32


def split_chunks(texts: pa.Array, mean_bytes: int) -> list[list[bytes]]:
    """Split each text into content-defined chunks without splitting a UTF-8 character."""
    data, offsets = get_bytes_and_offsets(texts)
    hashes = _GEAR.take(data)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    cut_points = np.flatnonzero(hashes[:-1] < (1 << 32) // mean_bytes) + 1
    relative_offsets = (
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    )
    cut_points = cut_points[
        (relative_offsets >= _WINDOW_BYTES) & (data[cut_points] & 0xC0 != 0x80)
    ]
    cut_points = cut_points[np.diff(cut_points, prepend=0) >= _WINDOW_BYTES]

    bounds = np.union1d(cut_points, offsets)
    content = data.tobytes()
    chunks = [content[start:end] for start, end in pairwise(bounds.tolist())]
    return [
        chunks[start:end]
        for start, end in pairwise(np.searchsorted(bounds, offsets).tolist())
    ]


def merge_chunk_tokens(parts: list[np.ndarray], tokenizer: ByteBpe) -> np.ndarray:
    """Merge separately encoded parts into the token ids of the full text.

    A window of words around each chunk boundary is re-encoded, doubling in size until the new ids
    match the old ones at both ends. The window is aligned to word boundaries, which tokens never
    cross, so a match guarantees an exact result.
    """
    raw_ids = np.concatenate([np.empty(0, ID_TYPE), *parts])
    if len(parts) < 2:
        return raw_ids
    word_bounds = tokenizer.word_edges(raw_ids)
    bounds = sizes_to_offsets([len(part) for part in parts])[1:-1]
    segments, cursor = [], 0
    for boundary, word_idx in zip(
        bounds.tolist(), np.searchsorted(word_bounds, bounds).tolist()
    ):
        if boundary < cursor or word_bounds[word_idx] == boundary:
            continue
        n_words, converged = 1, False
        while not converged:
            start = max(cursor, word_bounds[max(word_idx - n_words, 0)])
            end = word_bounds[min(word_idx + n_words, len(word_bounds)) - 1]
            ids = tokenizer.encode(tokenizer.decode(raw_ids[start:end]))
            converged = (start == cursor or ids[0] == raw_ids[start]) and (
                end == len(raw_ids) or ids[-1] == raw_ids[end - 1]
            )
            n_words *= 2
        segments += [raw_ids[cursor:start], ids]
        cursor = end
    return np.concatenate([*segments, raw_ids[cursor:]])


def _load_byte_bpe(spark: SparkSession, path: str) -> ByteBpe:
    tokenizer = load_tokenizer(spark, path)
    if not isinstance(tokenizer, ByteBpe):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer


def _compress_text(col_name: str) -> Column:
    """Compress a text column with Zstandard.

    Entropy coding makes the text a third smaller than the shuffle codec does.
    """

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    return compress(col_name)


def _chunk_batches(
    batches: Batches, mean_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Decompress and chunk texts, yielding batches with per-row ``(fingerprint, chunk)`` lists."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in rebatch_by_bytes(batches, "compressed", BATCH_BYTES // 2):
        texts = [
            decompressor.decompress(blob) for blob in batch["compressed"].to_pylist()
        ]
        rows = split_chunks(pa.array(texts, pa.large_binary()), mean_bytes)
        yield batch, [
            [(xxhash.xxh3_128_digest(chunk), chunk) for chunk in row] for row in rows
        ]


def _get_chunk_references(texts: DataFrame, mean_bytes: int) -> DataFrame:
    """Return one ``(key, fingerprint)`` row per distinct chunk of each text."""

    def fingerprint_chunks(batches: Batches):
        for batch in rebatch_by_bytes(batches):
            rows = zip(
                batch["key"].to_pylist(), split_chunks(batch["text"], mean_bytes)
            )
            yield rows_to_columns(
                (key, xxhash.xxh3_128_digest(chunk))
                for key, chunks in rows
                for chunk in dict.fromkeys(chunks)
            )

    return map_batches(
        texts.select("key", "text"), fingerprint_chunks, "key long, fingerprint binary"
    )


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    mean_chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Encode each row as ``doc_id``, packed ``token_ids``, ``n_chunks`` and ``n_shared_chunks``.

    If ``decode`` is set, also decode the ids into a ``text`` column. This is equivalent to calling
    :func:`decode_documents`, but avoids a second Python worker per task.

    Texts are shuffled once, by a per-document hash key. Only fingerprints and ids are shuffled by
    chunk, using map-side partial aggregation and a join that Spark can split on skew, so a chunk
    may appear in any number of documents.

    Null and empty texts produce no token ids. Duplicate rows and rows with a null ``doc_id`` are
    encoded normally, and empty input returns no rows.
    """
    tokenizer = _load_byte_bpe(documents.sparkSession, tokenizer_path)
    id_type = narrowest_id_type(tokenizer.vocabulary_size - 1)

    def encode_shared_chunks(batches: Batches):
        for batch, rows in _chunk_batches(batches, mean_chunk_bytes):
            yield rows_to_columns(
                (
                    digest,
                    tokenizer.encode(chunks[digest].decode()).astype(id_type).tobytes(),
                )
                for chunks, owned_digests in zip(
                    map(dict, rows), batch["owned"].to_pylist()
                )
                for digest in owned_digests
                if digest in chunks
            )

    def encode_row(chunks: list[tuple[bytes, bytes]], shared: list[dict] | None):
        cache = {
            item["fingerprint"]: np.frombuffer(item["ids"], id_type)
            for item in shared or []
        }
        parts = []
        for is_cached, group in groupby(chunks, lambda chunk: chunk[0] in cache):
            if is_cached:
                parts += [cache[fingerprint] for fingerprint, _ in group]
            else:
                parts.append(
                    tokenizer.encode(b"".join(chunk for _, chunk in group).decode())
                )
        n_shared = sum(fingerprint in cache for fingerprint, _ in chunks)
        ids = merge_chunk_tokens(parts, tokenizer)
        return (
            ids.tobytes(),
            len(chunks),
            n_shared,
            tokenizer.decode(ids) if decode else None,
        )

    def encode_batches(batches: Batches):
        for batch, rows in _chunk_batches(batches, mean_chunk_bytes):
            yield batch["doc_id"], *rows_to_columns(
                map(encode_row, rows, batch["shared"].to_pylist())
            )

    # Token ids are looked up by fingerprint, so hash collisions on the join key are harmless.
    texts = select_texts(documents).withColumn("key", F.xxhash64("doc_id", "text"))
    compressed_docs = texts.select(
        "key", "doc_id", _compress_text("text").alias("compressed")
    )
    chunk_refs = _get_chunk_references(texts, mean_chunk_bytes)
    chunk_owners = (
        chunk_refs.groupBy("fingerprint")
        .agg(F.min("key").alias("key"), F.max("key").alias("last_key"))
        .filter(F.col("key") < F.col("last_key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("owned"))
    )
    encoded_chunks = map_batches(
        compressed_docs.join(chunk_owners, "key"),
        encode_shared_chunks,
        "fingerprint binary, ids binary",
    )
    shared_chunks = (
        chunk_refs.join(encoded_chunks.distinct(), "fingerprint")
        .groupBy("key")
        .agg(F.collect_set(F.struct("fingerprint", "ids")).alias("shared"))
    )
    schema = "doc_id long, token_ids binary, n_chunks long, n_shared_chunks long, text string"
    result = map_batches(
        compressed_docs.join(shared_chunks, "key", "left"), encode_batches, schema
    )
    return result if decode else result.drop("text")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``token_ids`` into ``text``, including special tokens. Null decodes to ''."""
    tokenizer = _load_byte_bpe(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed)
        ids = (data[start:end].view(ID_TYPE) for start, end in pairwise(offsets))
        return pa.array(map(tokenizer.decode, ids), pa.string(), size=len(packed))

    return encoded.withColumn("text", decode("token_ids"))
