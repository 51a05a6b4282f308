"""Detect verbatim and paraphrased benchmark items in documents.

Every corpus passage is compared with every benchmark passage in a latent semantic space. Where the
cosine similarity is high, the item is aligned with the document by longest common subsequence
(LCS), and the document is searched for the item's answer. The benchmark is broadcast in blocks of
bounded size, so documents are never shuffled.

A loose paraphrase can have a low cosine similarity. An item is therefore also aligned wherever a
document contains enough of its terms, so no match that the alignment would accept is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    Batches,
    rows_to_columns,
    map_batches,
    rebatch_by_bytes,
    expand_run_indices,
    select_texts,
    sanitize_text,
)
from pumphouse.llm.latent_space import (
    PASSAGE_TERMS,
    Passages,
    TermSpace,
    fit_svd_basis,
    get_term_indices,
    compute_idf_weights,
)
from pumphouse.llm.term_index import TermIndex
from pumphouse.llm.words import split_terms
from pumphouse.operators.joins import union_all
from pumphouse.sources.scratch import materialise
from pumphouse.sources.tables import create_empty_df

_SCHEMA = (
    "doc_id long, item_id long, lcs_share double, answer_found boolean, cosine double, "
    "start_term long, end_term long"
)
# Number of trailing terms used as the answer when an item has no explicit one.
_CLOSING_TERMS = 4
_COSINES_PER_BATCH = 1 << 18
# Fraction of the leak threshold that common terms are assumed to match, to avoid looking them up.
_COMMON_TERM_WEIGHT_SHARE = 0.6


@dataclass(frozen=True)
class LeakSearchConfig:
    """Latent index settings and leak detection thresholds.

    The basis has ``rank`` dimensions and is fitted in ``svd_passes`` passes over all documents.
    Term weighting and the search also cover all documents. The benchmark is processed in blocks of
    about ``block_bytes``.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``, or if enough of an
    item's terms occur nearby. It is a leak if the document contains ``min_share`` of the item's
    terms in order, or ``min_share_with_answer`` of them plus the verbatim answer. Shares are
    IDF-weighted, and at least ``min_terms`` terms must match.
    """

    rank: int = 192
    svd_passes: int = 2
    block_bytes: int = 1 << 20
    min_cosine: float = 0.3
    min_share: float = 0.5
    min_share_with_answer: float = 0.35
    min_terms: int = 8


class Alignment(NamedTuple):
    """A common subsequence's share of the item's weight, term count and span in the text."""

    share: float
    terms: int
    start: int
    end: int


def compute_weighted_lcs(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> Alignment:
    """Compute the longest common subsequence, weighting the item's terms by ``weights``."""
    # Skip terms that occur on only one side, since they cannot be part of the LCS.
    matches = item[:, None] == text
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    dp = np.zeros((len(rows) + 1, len(columns) + 1))
    for row, gains in enumerate(matches[rows][:, columns] * weights[rows, None]):
        dp[row + 1, 1:] = np.maximum.accumulate(
            np.maximum(dp[row, 1:], dp[row, :-1] + gains)
        )
    positions = []
    row = len(rows)
    column = len(columns)
    while dp[row, column]:
        column = int(dp[row].searchsorted(dp[row, column]))
        row = int(dp[:, column].searchsorted(dp[row, column])) - 1
        column -= 1
        positions.append(int(columns[column]))
    share = dp[-1, -1] / weights.sum(dtype=float)
    return Alignment(
        share, len(positions), min(positions, default=0), max(positions, default=-1) + 1
    )


def _find_term_sequence(terms: np.ndarray, text: np.ndarray) -> int:
    """Return the index of the first contiguous occurrence of ``terms`` in ``text``, or -1."""
    return text.tobytes().find(terms.tobytes()) // terms.itemsize


class _BenchmarkMatcher:
    """Executor-side matcher for one block of the benchmark."""

    def __init__(
        self,
        items: pa.RecordBatch,
        idf: np.ndarray,
        columns: np.ndarray,
        basis: np.ndarray,
        settings: LeakSearchConfig,
    ):
        self.settings = settings
        self.space = TermSpace(idf, columns)
        self.basis = self.space.weighted(basis)
        self.item_ids = items["item_id"].to_pylist()
        self.queries = Passages(items["text"])
        self.items = self.queries.terms.per_text()
        pairs = zip(split_terms(items["answer"]).per_text(), self.items)
        self.answers = [
            answer if len(answer) else item[-_CLOSING_TERMS:] for answer, item in pairs
        ]
        latent = self.space.project(self.queries, self.basis)
        # Divide by the projection's squared norm so that a query's cosine with itself is 1.
        self.directions = latent.T / np.maximum(np.vecdot(latent, latent), 1e-9)
        self.leads = np.minimum(self.queries.starts, PASSAGE_TERMS)
        self.stretches = [
            self.items[item_idx][offset - prefix_len : offset + 2 * PASSAGE_TERMS]
            for item_idx, offset, prefix_len in zip(
                self.queries.rows, self.queries.starts, self.leads
            )
        ]
        self.weights = [idf[get_term_indices(span)] for span in self.stretches]
        self.totals = [weights.sum() for weights in self.weights]
        answers = [self.answers[item_idx] for item_idx in self.queries.rows]
        common_share = _COMMON_TERM_WEIGHT_SHARE * min(
            settings.min_share, settings.min_share_with_answer
        )
        self.index = TermIndex(
            self.stretches, answers, idf, common_share, 2 * PASSAGE_TERMS
        )

    def with_enough_terms(self, passages: Passages) -> np.ndarray:
        """Find the (passage, query) pairs with enough term overlap to possibly pass verification.

        Returns sorted flat indices into the passage-by-query matrix.
        """
        settings, flat_indices = self.settings, []
        starts = passages.terms.offsets[passages.rows] + passages.starts
        thresholds = settings.min_share, settings.min_share_with_answer
        for queries, positions in self.index.matches(
            passages.terms.values, *thresholds
        ):
            last = positions + self.leads[queries] + PASSAGE_TERMS
            low, high = np.searchsorted(
                starts, [last - self.index.reach[queries], last], "right"
            )
            match, offsets = expand_run_indices(high - low)
            flat_indices.append(
                np.unique((low[match] + offsets) * len(self.stretches) + queries[match])
            )
        return np.sort(np.concatenate(flat_indices))

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, query, cosine) for pairs with high similarity or enough term overlap."""
        latent = self.space.project(passages, self.basis)
        n_queries = len(self.queries.rows)
        step = max(64, _COSINES_PER_BATCH // n_queries)
        term_hits = self.with_enough_terms(passages)
        for first in range(0, len(latent), step):
            cosines = (latent[first : first + step] @ self.directions).ravel()
            is_candidate = cosines >= self.settings.min_cosine
            low, high = np.searchsorted(
                term_hits, [first * n_queries, (first + step) * n_queries]
            )
            is_candidate[term_hits[low:high] - first * n_queries] = True
            for idx in np.flatnonzero(is_candidate).tolist():
                yield first + idx // n_queries, idx % n_queries, min(
                    float(cosines[idx]), 1.0
                )

    def verify(
        self, text: np.ndarray, passage_start: int, query: int
    ) -> tuple[Alignment, bool] | None:
        """Align the item span around a query with the text window around a passage.

        Returns the alignment and whether the answer was found, or None if there is no leak.
        """
        settings = self.settings
        item_idx = self.queries.rows[query]
        item = self.stretches[query]
        weights = self.weights[query]
        prefix_len = int(self.leads[query])
        offset = max(passage_start - prefix_len - PASSAGE_TERMS, 0)
        window = text[offset : passage_start - prefix_len + len(item) + PASSAGE_TERMS]
        sorted_terms = np.sort(window)
        overlap = weights @ (
            sorted_terms.take(sorted_terms.searchsorted(item), mode="clip") == item
        )
        if overlap / self.totals[query] < min(
            settings.min_share, settings.min_share_with_answer
        ):
            return None

        answer = self.answers[item_idx]
        has_answer = (
            _find_term_sequence(
                answer, text[offset : offset + len(window) + len(answer)]
            )
            >= 0
        )
        # Fast path: an exact match is its own longest common subsequence.
        if (start := _find_term_sequence(item, window)) >= 0:
            return (
                Alignment(1.0, len(item), offset + start, offset + start + len(item)),
                has_answer,
            )
        lcs = compute_weighted_lcs(item, weights, window)
        threshold = settings.min_share_with_answer if has_answer else settings.min_share
        if lcs.share >= threshold and lcs.terms >= settings.min_terms:
            return (
                lcs._replace(start=offset + lcs.start, end=offset + lcs.end),
                has_answer,
            )
        return None

    def leaks(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Return the best verified match for each (document, item) pair."""
        passages = Passages(batch["text"])
        texts, best = passages.terms.per_text(), {}
        for passage, query, cosine in self.candidates(passages):
            row = passages.rows[passage]
            if verified := self.verify(
                texts[row], int(passages.starts[passage]), query
            ):
                lcs, has_answer = verified
                match = (
                    round(lcs.share, 4),
                    has_answer,
                    round(cosine, 2),
                    lcs.start,
                    lcs.end,
                )
                key = row, self.item_ids[self.queries.rows[query]]
                best[key] = max(match, best.get(key, match))
        return (
            (batch["doc_id"][row].as_py(), item, *match)
            for (row, item), match in best.items()
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the items and collect them to the driver in blocks of about ``block_bytes``."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        sanitize_text().alias("text"),
        sanitize_text(answer).alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("*"), n_blocks) == block_id).toArrow()
        yield from block.sort_by("text").combine_chunks().to_batches()


def _search_leaks(
    texts: DataFrame, index: tuple, settings: LeakSearchConfig
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Batches):
        matcher = None
        for batch in rebatch_by_bytes(batches):
            matcher = matcher or _BenchmarkMatcher(*broadcast_index.value, settings)
            yield rows_to_columns(matcher.leaks(batch))

    leaks = materialise(map_batches(texts, search_partition, _SCHEMA), "leaks")
    broadcast_index.destroy()
    return leaks


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item. Clean documents produce no rows.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``. The result has
    ``doc_id``, ``item_id``, the match evidence (``lcs_share``, ``answer_found`` and the latent
    ``cosine``) and the matched span (``start_term`` and ``end_term``). If several spans match, the
    best aligned is returned, with ties going to the last. Case and punctuation are ignored. Long
    items are matched in spans of 96 terms, and items shorter than ``min_terms`` must match exactly.

    Null and empty texts on either side never match. Duplicate items count once, duplicate documents
    are reported separately, null ids are preserved, and an empty input produces no rows.
    """
    texts = select_texts(documents)
    idf, n_passages = compute_idf_weights(texts)
    leak_dfs = [create_empty_df(documents.sparkSession, _SCHEMA)]
    for items in _iter_benchmark_blocks(benchmark, settings.block_bytes):
        queries = Passages(items["text"])
        if n_passages and len(queries.rows):
            space = TermSpace.around(queries, idf)
            basis = fit_svd_basis(
                texts, 1, queries, space, settings.rank, settings.svd_passes
            )
            leak_dfs.append(
                _search_leaks(texts, (items, idf, space.columns, basis), settings)
            )
    return union_all(leak_dfs)


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    # Use a hash of id and text as the join key, so null and duplicate ids are evaluated per row.
    row_key = F.xxhash64(documents["doc_id"], documents["text"])
    keyed_docs = documents.select(row_key.alias("doc_id"), "text")
    leak_keys = find_leaks(keyed_docs, benchmark, settings).select("doc_id")
    return documents.join(leak_keys, row_key == leak_keys["doc_id"], "left_anti")
