"""Latent semantic analysis of overlapping passages.

Passages are 32-term sliding windows with a stride of 16, represented as L2-normalised TF-IDF
vectors of hashed terms. A randomised SVD (Halko, Martinsson and Tropp, "Finding Structure with
Randomness", 2011) finds the directions in which passages vary most, and similarity is measured in
that subspace. The passage matrix is never materialised: each product with it is computed in one
distributed pass over the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pumphouse.llm.batches import sizes_to_offsets, expand_run_indices, sum_arrays
from pumphouse.llm.words import Hashes, split_terms

STRIDE = 16
PASSAGE_TERMS = 2 * STRIDE

_TERM_BITS = 20
# Padding index for short passages. It is just past the hashed term range and has zero weight.
_PADDING = 1 << _TERM_BITS
_OVERSAMPLING = 16
_ROWS_PER_BATCH = 256


def get_term_indices(hashes: np.ndarray) -> np.ndarray:
    """Map term hashes to indices in the weight table."""
    return (hashes >> 64 - _TERM_BITS).astype(np.int32)


def _row_sums(
    matrix: np.ndarray, segment_ids: np.ndarray, rows: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum the given matrix rows by segment. Expects short segments and sorted ``segment_ids``."""
    counts = np.bincount(segment_ids, minlength=n_segments)
    offsets = sizes_to_offsets(counts)
    order = np.argsort(-counts)[: np.count_nonzero(counts)]
    sums = np.zeros((n_segments, matrix.shape[1]), np.float32)
    for batch_start in range(0, len(order), _ROWS_PER_BATCH):
        batch_segments = order[batch_start : batch_start + _ROWS_PER_BATCH]
        starts = offsets[batch_segments]
        sizes = counts[batch_segments]
        batch_sums = matrix.take(rows[starts], axis=0)
        for step, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(1, sizes[0])).tolist(), 1
        ):
            batch_sums[:n_active] += matrix.take(rows[starts[:n_active] + step], axis=0)
        sums[batch_segments] = batch_sums
    return sums


class Passages:
    """Passages of a batch of texts. Adjacent passages overlap by half, so sums are per half."""

    def __init__(self, texts: pa.Array):
        self.terms: Hashes = split_terms(texts)
        n_terms = np.diff(self.terms.offsets)
        n_halves = np.where(n_terms, np.maximum(-(-n_terms // STRIDE), 2), 0)
        half_offsets = sizes_to_offsets(n_halves)
        pad_positions = np.repeat(self.terms.offsets[1:], STRIDE * n_halves - n_terms)
        term_indices = np.insert(
            get_term_indices(self.terms.values), pad_positions, _PADDING
        )
        # Deduplicate terms within each half so that a repeated word cannot dominate a passage.
        self.halves = np.sort(term_indices.reshape(-1, STRIDE))
        self.halves[:, 1:][np.diff(self.halves) == 0] = _PADDING
        # Per passage: the source text's row, the index of its first half and its term offset.
        self.rows, passage_indices = expand_run_indices(np.maximum(n_halves - 1, 0))
        self.firsts = half_offsets[self.rows] + passage_indices
        self.starts = STRIDE * passage_indices

    def _slots(self) -> np.ndarray:
        """Return each passage's sorted term indices. A term in both halves appears twice."""
        term_indices = self.halves.take(self.firsts[:, None] + [0, 1], axis=0).reshape(
            -1, PASSAGE_TERMS
        )
        term_indices.sort()
        return term_indices

    @cached_property
    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse term frequencies as (passage, term index, count) arrays, ordered by passage."""
        term_indices = self._slots()
        is_run_start = np.ones(term_indices.shape, bool)
        is_run_start[:, 1:] = term_indices[:, 1:] != term_indices[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        return (
            run_starts // PASSAGE_TERMS,
            term_indices.take(run_starts),
            np.diff(run_starts, append=term_indices.size),
        )

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        weights = idf.take(self.halves).astype(float)
        term_indices = self._slots()
        half_squared_norms = np.einsum("ij,ij->i", weights, weights)
        rows, positions = np.divmod(
            np.flatnonzero(term_indices[:, 1:] == term_indices[:, :-1]),
            PASSAGE_TERMS - 1,
        )
        cross_terms = np.bincount(
            rows,
            idf.take(term_indices[rows, positions]).astype(float) ** 2,
            len(term_indices),
        )
        squared_norms = (
            half_squared_norms[self.firsts]
            + half_squared_norms[self.firsts + 1]
            + 2 * cross_terms
        )
        return np.sqrt(squared_norms).astype(np.float32)


@dataclass(frozen=True)
class TermSpace:
    """IDF weights for all terms and column indices for query terms. Other terms map to column 0.

    Terms absent from the queries cannot contribute to a dot product with a query. They only affect
    a passage's norm, so dimensionality scales with the query vocabulary rather than the corpus.
    """

    idf: np.ndarray
    columns: np.ndarray

    @classmethod
    def around(cls, queries: Passages, idf: np.ndarray) -> "TermSpace":
        """Build a term space from the query vocabulary."""
        query_terms = np.setdiff1d(queries.halves, _PADDING)
        columns = np.zeros(len(idf), np.int32)
        columns[query_terms] = np.arange(len(query_terms)) + 1
        return cls(idf, columns)

    def weighted(self, basis: np.ndarray) -> np.ndarray:
        """Scale each row of ``basis`` by its term's IDF. Expects one row per term space column."""
        return basis * np.append(np.float32(0), self.idf[self.columns > 0])[:, None]

    def _cells(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the half index and column index of each in-vocabulary term in the passages."""
        columns = self.columns.take(passages.halves).ravel()
        positions = np.flatnonzero(columns > 0)
        return positions // STRIDE, columns[positions]

    def project(self, passages: Passages, weighted_basis: np.ndarray) -> np.ndarray:
        """Project the normalised passage vectors onto a basis scaled by :meth:`weighted`."""
        half_sums = _row_sums(
            weighted_basis, *self._cells(passages), len(passages.halves)
        )
        projections = (half_sums[:-1] + half_sums[1:]).take(passages.firsts, axis=0)
        projections /= passages.lengths(self.idf)[:, None]
        return projections

    def add_gram_product(
        self, acc: np.ndarray, passages: Passages, weighted_factor: np.ndarray
    ) -> None:
        """Add the product of the passages' Gram matrix and a factor to ``acc`` in place.

        The factor must already be scaled by :meth:`weighted`, and the caller must apply the same
        scaling to the accumulated result. Cost depends on the number of terms in the passages,
        not on the dimensionality of the space.
        """
        halves, columns = self._cells(passages)
        sums = _row_sums(weighted_factor, halves, columns, len(passages.halves))
        scales = np.zeros(len(sums), np.float32)
        scales[passages.firsts] = passages.lengths(self.idf) ** -2
        sums[:-1] += sums[1:]
        sums *= scales[:, None]
        sums[1:] += sums[:-1]
        # Sum frequent terms in chunks, since the longest segment determines the iteration count.
        columns, halves = np.divmod(
            np.sort(columns.astype(np.int64) << 32 | halves), 1 << 32
        )
        while len(columns):
            counts = np.diff(np.flatnonzero(np.diff(columns, prepend=-1, append=-1)))
            is_chunk_start = expand_run_indices(counts)[1] % STRIDE == 0
            sums = _row_sums(
                sums, np.cumsum(is_chunk_start) - 1, halves, is_chunk_start.sum()
            )
            columns = columns[is_chunk_start]
            is_reduced = np.repeat(counts <= STRIDE, counts)[is_chunk_start]
            acc[columns[is_reduced]] += sums[is_reduced]
            columns = columns[~is_reduced]
            halves = np.flatnonzero(~is_reduced)

    def dense(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield dense batches of the normalised passage vectors, restricted to this space."""
        rows, term_indices, counts = passages.counted
        columns = self.columns[term_indices]
        n_columns = self.columns.max() + 1
        values = (
            counts
            * self.idf[term_indices]
            / passages.lengths(self.idf)[rows]
            * (columns > 0)
        )
        for start in range(0, len(passages.rows), _ROWS_PER_BATCH):
            batch_slice = slice(
                *np.searchsorted(rows, [start, start + _ROWS_PER_BATCH])
            )
            block = np.zeros((rows[batch_slice][-1] - start + 1, n_columns), np.float32)
            block[rows[batch_slice] - start, columns[batch_slice]] = values[batch_slice]
            yield block


def compute_idf_weights(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF, treating passages as documents, and the total passage count."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = Passages(batch["text"])
        np.add.at(counts, passages.counted[1], 1.0)
        counts[-1] += len(passages.rows)

    counts = sum_arrays(texts.select("text"), accumulate_counts, (_PADDING + 2,))
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    idf[_PADDING] = 0
    return idf.astype(np.float32), int(counts[-1])


def fit_svd_basis(
    texts: DataFrame,
    corpus_weight: float,
    queries: Passages,
    space: TermSpace,
    rank: int,
    passes: int,
) -> np.ndarray:
    """Compute the leading right singular vectors of the combined corpus and query passages.

    The corpus has ``corpus_weight`` times the total weight of the queries, regardless of its size;
    otherwise the basis would miss the rare terms that distinguish the queries. Each pass is a power
    iteration that multiplies the current subspace by the passages' Gram matrix, and the singular
    vectors are taken from the final product.
    """

    def compute_gram_product(subspace: np.ndarray) -> np.ndarray:
        sc = texts.sparkSession.sparkContext
        broadcast_arrays = sc.broadcast(
            (space.idf, space.columns, space.weighted(subspace))
        )

        def accumulate_product(acc: np.ndarray, passages: Passages) -> None:
            idf, columns, factor = broadcast_arrays.value
            TermSpace(idf, columns).add_gram_product(acc, passages, factor)
            # No query term maps to row 0, so reuse it for the passage count.
            acc[0] += len(passages.rows)

        corpus_product = sum_arrays(
            texts.select("text"),
            lambda acc, batch: accumulate_product(acc, Passages(batch["text"])),
            subspace.shape,
            np.float32,
        )
        accumulate_product(query_product := np.zeros(subspace.shape), queries)
        broadcast_arrays.destroy()
        product = (
            corpus_weight * corpus_product / max(corpus_product[0, 0], 1)
            + query_product / query_product[0, 0]
        )
        return space.weighted(product).astype(np.float32)

    shape = space.columns.max() + 1, rank + _OVERSAMPLING
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(passes):
        product = compute_gram_product(np.linalg.qr(product).Q)
    singular_vectors, singular_values, _ = np.linalg.svd(product, full_matrices=False)
    return singular_vectors[
        :, : min(rank, np.count_nonzero(singular_values > 1e-6 * singular_values[0]))
    ].copy()
