"""Count tokens without storing the token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    BATCH_BYTES,
    balanced_ranges,
    byte_ranges,
    select_texts,
)
from pumphouse.llm.tokenizer import PIECE_CHARS, Tokenizer, load_tokenizer


def token_count(
    text: Column | str,
    tokenizer: Tokenizer,
    batch_bytes: int = BATCH_BYTES,
    piece_chars: int = PIECE_CHARS,
) -> Column:
    """Return the number of tokens in a text, or 0 for null.

    Texts longer than ``piece_chars`` are split at boundaries that preserve their tokens, and the
    pieces are encoded in batches of ``batch_bytes``. Tokenizer memory usage is therefore
    independent of text length and row count, and only the counts are returned to the JVM.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for start, end in byte_ranges(texts, batch_bytes):
            row_indices, pieces = [], []
            for row_idx, document in enumerate(texts[start:end].to_pylist(), start):
                for piece in tokenizer.pieces(document or "", piece_chars):
                    row_indices.append(row_idx)
                    pieces.append(piece)
            for low, high in balanced_ranges(
                [len(p.encode()) for p in pieces], batch_bytes
            ):
                lengths = [len(ids) for ids in tokenizer.encode_batch(pieces[low:high])]
                np.add.at(counts, row_indices[low:high], lengths)
        return pa.array(counts)

    return count(text)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, without a shuffle.

    Null and empty texts have zero bytes and tokens. Duplicate rows and rows with a null id are
    counted like any other. Empty input produces an empty result.
    """
    tokenizer = load_tokenizer(documents.sparkSession, tokenizer_path)
    counts = select_texts(documents).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
