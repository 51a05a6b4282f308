"""Kernels that find and verify near-duplicate passages.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's shingle hashes, every passage
that lies within a node's subtree and contains the node has that node's hash as its min-hash. A
single compact window therefore represents all of these passages, and a text of n shingles has only
about 2n/t windows that are wide enough for a passage of t shingles.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, groupby, pairwise, repeat
from operator import eq, sub
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pumphouse.llm.batches import (
    Batches,
    rows_to_columns,
    get_bytes_and_offsets,
    sizes_to_offsets,
    rebatch_by_bytes,
    expand_run_indices,
)
from pumphouse.llm.words import Hashes, combine_hashes, mix64, shingles, split_words

# Number of low bits in a signature that identify its hash function.
FUNCTION_BITS = 6
# Invertible hash of positions. It breaks ties between equal hashes, which keeps the tree shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_CELLS_PER_BATCH = 1 << 15
_ROUNDING_TOLERANCE = 1e-4
# Number of shingles compared per step when extending a matching run.
_STRIDE = 1 << 10


def find_cartesian_subtrees(
    hashes: Hashes, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, root and end of every Cartesian subtree at least ``min_width`` wide.

    The trees of all texts are built together, level by level, by splitting each range at its
    minimum hash.
    """
    tie_breakers = np.arange(len(hashes.values) + 1, dtype=np.uint32) * _HASH_MULTIPLIER
    keys = np.append(hashes.values, np.uint64(0)) >> 32 << 32 | tie_breakers
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    nodes = [np.empty((3, 0), np.int64)]
    while (is_wide := ends - starts >= min_width).any():
        starts, ends = starts[is_wide], ends[is_wide]
        min_keys = np.minimum.reduceat(
            keys[: ends[-1] + 1], np.ravel([starts, ends], "F")
        )[::2]
        roots = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(np.int64)
        nodes.append(np.stack([starts, roots, ends]))
        starts = np.ravel([starts, roots + 1], "F")
        ends = np.ravel([roots, ends], "F")
    return tuple(np.hstack(nodes))


def _iter_row_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    """Yield each list as a NumPy array: 1-D for numbers, or 2-D with one row per struct."""
    values = lists.flatten()
    is_struct = pa.types.is_struct(values.type)
    values = np.column_stack(values.flatten()) if is_struct else values.to_numpy()
    offsets = sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


class _MatchRun(NamedTuple):
    """A run of consecutive shingles shared by a query and its source."""

    start: int
    end: int
    source_start: int
    source_end: int


class _SourceText:
    """The shingle hashes of a candidate source text, indexed for alignment."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.places = np.argsort(hashes, kind="stable")
        self.ascending = hashes[self.places]
        # Position of each shingle's previous occurrence, or None if there are no duplicates.
        self.previous = None
        if len(duplicates := (self.ascending[1:] == self.ascending[:-1]).nonzero()[0]):
            self.previous = np.full(len(hashes), -1)
            self.previous[self.places[duplicates + 1]] = self.places[duplicates]

    def n_distinct(self, start: int, end: int) -> int:
        """Count the distinct shingles in ``[start, end)``."""
        if self.previous is None:
            return end - start
        return int(np.count_nonzero(self.previous[start:end] < start))

    def runs(self, query: Sequence[int]) -> Iterator[_MatchRun]:
        """Greedily align the query with this source and yield the matching runs.

        If the source repeats a shingle, the first occurrence after the previous run is preferred.
        """
        hashes = self.hashes
        values = self.ascending.data
        positions = self.places.data
        query = np.asarray(query, hashes.dtype)
        ranks = self.ascending.searchsorted(query)
        is_shared = np.zeros(len(query) + 2, bool)
        is_shared[1:-1] = self.ascending.take(ranks, mode="clip") == query
        boundaries = (is_shared[1:] != is_shared[:-1]).nonzero()[0].tolist()
        source_end = 0
        for start, stop in zip(boundaries[::2], boundaries[1::2]):
            while start < stop:
                rank = ranks.item(start)
                if self.previous is not None and positions[rank] < source_end:
                    last = bisect_right(values, values[rank], rank)
                    rank += (bisect_left(positions, source_end, rank, last) - rank) % (
                        last - rank
                    )
                shift = positions[rank] - start
                end = min(stop, len(hashes) - shift)
                for pos in range(start + 1, end, _STRIDE):
                    chunk_end = min(pos + _STRIDE, end)
                    is_mismatch = (
                        query[pos:chunk_end] != hashes[pos + shift : chunk_end + shift]
                    )
                    if (mismatch_offset := is_mismatch.tobytes().find(1)) >= 0:
                        end = pos + mismatch_offset
                        break
                source_end = end + shift
                yield _MatchRun(start, end, start + shift, source_end)
                start = end


class SourceShingleIndex:
    """An inverted index with one entry per distinct (shingle, source) pair, sorted by shingle.

    Each entry stores two prefix counts of the shingles that occur only once in their source:
    ``before`` the entry's last occurrence, and ``through`` its first occurrence.
    """

    def __init__(self, sources: list[np.ndarray]):
        self.sources, self._opened = sources, {}
        values = np.concatenate(sources)
        owners = np.repeat(np.arange(len(sources)), [len(source) for source in sources])
        order = np.argsort(values, kind="stable")
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = np.diff(values[order]) | np.diff(owners[order])
        firsts = order[is_boundary[:-1]]
        lasts = order[is_boundary[1:]]
        self.shingles = values[firsts]
        self.owners = owners[firsts]
        self.is_single = firsts == lasts
        singleton_counts = sizes_to_offsets(
            np.bincount(firsts[self.is_single], minlength=len(values))
        )
        self.before = singleton_counts[lasts]
        self.through = singleton_counts[firsts + 1]

    def entries(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up distinct shingles and return the key index and entry index of every match."""
        starts = np.searchsorted(self.shingles, keys)
        key_idx, offsets = expand_run_indices(
            np.searchsorted(self.shingles, keys, "right") - starts
        )
        return key_idx, starts[key_idx] + offsets

    def source(self, source_idx: int) -> _SourceText:
        """Return a source indexed for alignment, caching it on first use."""
        if source_idx not in self._opened:
            self._opened[source_idx] = _SourceText(self.sources[source_idx])
        return self._opened[source_idx]


@dataclass(frozen=True)
class CompactWindows:
    """Settings and kernels for min-hash detection of near-duplicate passages.

    Two passages of ``min_words`` become a candidate pair if ``agreeing`` of their ``hashes``
    min-hashes are equal. At similarity 0.8, at least three of six match with 98% probability;
    recall is higher for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    agreeing: int = 3

    @property
    def min_shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    def _shingles(self, texts: pa.Array) -> Hashes:
        return shingles(split_words(texts), self.shingle_words)

    def windows(self, batches: Batches):
        """Yield each window's signature and the word range where minimum-length passages start."""
        for batch in rebatch_by_bytes(batches):
            tokens = self._shingles(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            results = []
            for seed in range(self.hashes):
                hashes = Hashes(mix64(tokens.values, seed), tokens.offsets)
                starts, roots, ends = find_cartesian_subtrees(hashes, self.min_shingles)
                rows = np.searchsorted(tokens.offsets, roots, "right") - 1
                signatures = (tokens.values[roots] << FUNCTION_BITS | seed).view(
                    np.int64
                )
                first = (
                    np.maximum(starts, roots - self.min_shingles + 1)
                    - tokens.offsets[rows]
                )
                last = (
                    np.minimum(roots, ends - self.min_shingles) - tokens.offsets[rows]
                )
                results.append(np.stack([doc_ids[rows], signatures, first, last + 1]))
            yield list(np.hstack(results))

    def excerpts(self, batches: Batches):
        """Yield the text of each candidate span in the ``stretches`` column."""
        for batch in rebatch_by_bytes(batches):
            words, (data, _) = split_words(batch["text"]), get_bytes_and_offsets(
                batch["text"]
            )
            rows = batch["stretches"].value_parent_indices().to_numpy()
            source_ids, starts, ends = map(
                np.asarray, batch["stretches"].flatten().flatten()
            )
            byte_starts = words.starts[words.offsets[rows] + starts]
            byte_ends = words.ends[
                np.minimum(words.offsets[rows] + ends, words.offsets[rows + 1]) - 1
            ]
            texts = [
                data[start:end].tobytes() for start, end in zip(byte_starts, byte_ends)
            ]
            yield batch["doc_id"].take(rows), source_ids, starts, texts

    def similar_passages(
        self, query: Sequence[int], source: _SourceText
    ) -> Iterator[tuple[_MatchRun, float]]:
        """Yield matching query and source passages with their exact Jaccard similarity.

        Starts with all matching runs in one group and splits at the widest gap while a group is
        below the similarity threshold or contains a long unmatched span. The source contains every
        shingle within the runs and none between them, so the union is counted without building it.
        """
        if not (runs := list(source.runs(query))):
            return
        starts, ends, src_starts, src_ends = zip(*runs)
        sizes = list(map(sub, starts[1:], ends))
        max_gap = self.min_shingles // 2
        unmatched = [
            query[end : end + size] if size <= max_gap else ()
            for end, size in zip(ends, sizes)
        ]
        is_distinct = len(set().union(*unmatched)) == sum(map(len, unmatched))
        gaps = list(map(max, sizes, map(abs, map(sub, src_starts[1:], src_ends))))
        cum_matched = [0, *accumulate(map(sub, ends, starts))]
        stack = [(0, len(runs) - 1)]
        while stack:
            first, last = stack.pop()
            if ends[last] - starts[first] < self.min_shingles:
                continue
            if first == last:
                yield runs[first], 1.0
                continue
            if max(sizes[first:last]) <= max_gap:
                src_start = min(src_starts[first : last + 1])
                src_end = max(src_ends[first : last + 1])
                n_matched = cum_matched[last + 1] - cum_matched[first]
                n_unmatched = ends[last] - starts[first] - n_matched
                if not is_distinct:
                    n_unmatched = len(set().union(*unmatched[first:last]))
                n_union = n_unmatched + source.n_distinct(src_start, src_end)
                if n_matched / n_union >= self.threshold:
                    n_intersection = (
                        len(set(query[starts[first] : ends[last]])) - n_unmatched
                    )
                    if (similarity := n_intersection / n_union) >= self.threshold:
                        yield _MatchRun(
                            starts[first], ends[last], src_start, src_end
                        ), similarity
                        continue
            widest_gap = max(gaps[first:last])
            splits = compress(
                range(first, last), map(eq, gaps[first:last], repeat(widest_gap))
            )
            _, split = min((abs(2 * split - first - last), split) for split in splits)
            stack += [(first, split), (split + 1, last)]

    def verify(self, batches: Batches):
        """Yield the passages of each excerpt that are similar to its source, as word offsets."""
        overlap = self.shingle_words - 1
        cached_hashes = None
        source = None
        for batch in rebatch_by_bytes(rebatch_by_bytes(batches), "excerpt"):
            queries = self._shingles(batch["excerpt"]).per_text()
            encoded = batch["text"].dictionary_encode()
            sources = self._shingles(encoded.dictionary).per_text()
            keys = batch.select(["doc_id", "source_id", "start"]).to_pydict().values()
            matches = []
            for doc_id, source_id, offset, query, n in zip(
                *keys, queries, encoded.indices.to_numpy()
            ):
                if not np.array_equal(cached_hashes, sources[n]):
                    cached_hashes = sources[n]
                    source = _SourceText(sources[n])
                for run, similarity in self.similar_passages(query.data, source):
                    query_span = doc_id, offset + run.start, offset + run.end + overlap
                    source_span = source_id, run.source_start, run.source_end + overlap
                    matches.append((*query_span, *source_span, similarity))
            yield rows_to_columns(matches)

    def fingerprints(self, batches: Batches):
        """Yield the hash, start and end of each minimum-length passage in ``stretches``."""
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"])
            starts, ends = map(np.asarray, batch["stretches"].flatten().flatten())
            span_idx, offsets = expand_run_indices(ends - starts)
            rows = batch["stretches"].value_parent_indices().to_numpy()[span_idx]
            first_words = words.offsets[rows] + starts[span_idx] + offsets
            hashes = combine_hashes(
                words.values[first_words + i] for i in range(self.min_words)
            )
            starts = starts[span_idx] + offsets
            yield batch["doc_id"].take(rows), hashes.view(
                np.int64
            ), starts, starts + self.min_words

    def hashed_excerpts(self, batches: Batches):
        """Yield the shingle hashes of each word span in the ``stretches`` column."""
        for batch in rebatch_by_bytes(batches):
            tokens = self._shingles(batch["text"])
            rows = batch["stretches"].value_parent_indices().to_numpy()
            starts, ends = map(np.asarray, batch["stretches"].flatten().flatten())
            n_shingles = np.diff(tokens.offsets)[rows]
            sizes = np.minimum(ends - self.shingle_words + 1, n_shingles) - starts
            span_idx, offsets = expand_run_indices(sizes)
            values = tokens.values[
                (tokens.offsets[rows] + starts)[span_idx] + offsets
            ].view(np.int64)
            shingle_lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
            yield batch["doc_id"].take(rows), starts, shingle_lists

    def _within_reach(
        self, is_shared: np.ndarray, is_single: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions that a match covering one of ``starts`` could span.

        Only shingles flagged in ``is_shared`` can match. A passage must begin and end with shared
        shingles, and their fraction must be at least ``threshold``. Similarity is computed on sets,
        so shingles that repeat within the excerpt are not penalised.
        """
        gains = np.where(
            is_shared, 1 - self.threshold + 1e-9, -self.threshold * is_single
        )
        sums = np.append(0, np.cumsum(gains))
        prefix_min = np.minimum.accumulate(np.where(is_shared, sums[:-1], np.inf))
        suffix_max = np.maximum.accumulate(
            np.where(is_shared, sums[1:], -np.inf)[::-1]
        )[::-1]
        starts = starts[
            suffix_max[starts + self.min_shingles - 1] >= prefix_min[starts]
        ]
        firsts = np.searchsorted(
            -prefix_min, -suffix_max[starts + self.min_shingles - 1]
        )
        ends = np.searchsorted(-suffix_max, -prefix_min[starts], "right")
        deltas = np.bincount(firsts, minlength=len(sums)) - np.bincount(
            ends, minlength=len(sums)
        )
        return np.cumsum(deltas[:-1]) > 0

    def probe_places(
        self, query: np.ndarray, doc_freqs: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the probe shingles used to look up candidate sources.

        Every source of a passage at one of ``starts`` contains at least one probe. Probes are
        selected rarest first, until the remaining shingles cannot form a matching passage.
        """
        _, inverse, counts = np.unique(query, return_inverse=True, return_counts=True)
        is_single = counts[inverse] == 1
        remaining = doc_freqs > 0
        is_probe = np.zeros(len(query), bool)
        while (
            remaining := remaining & self._within_reach(remaining, is_single, starts)
        ).any():
            is_probe |= remaining & (doc_freqs < 2 * doc_freqs[remaining].min())
            remaining &= ~is_probe
        return np.flatnonzero(is_probe)

    def probes(self, batches: Batches):
        """Yield the excerpts that may have a duplicate passage at ``stretches``, with their probes.

        Shingles with identical posting lists retrieve the same sources, so only the lowest hash is
        kept. Each row also has the candidate start positions and a grouping key: the excerpt's most
        frequent shingle that is at most twice as frequent as its most frequent probe. Excerpts that
        need the same sources usually share this key.
        """
        for batch in batches:
            results = []
            lists = (
                _iter_row_arrays(batch[name])
                for name in ("shingles", "held", "stretches")
            )
            for row, (offset, query, stats, spans) in enumerate(
                zip(batch["start"].to_pylist(), *lists)
            ):
                doc_freqs, posting_keys = np.zeros((2, len(query)), np.int64)
                doc_freqs[stats[:, 0]], posting_keys[stats[:, 0]] = (
                    stats[:, 1],
                    stats[:, 2],
                )
                word_pos = offset + np.arange(len(query) - self.min_shingles + 1)
                starts = np.flatnonzero(
                    np.searchsorted(np.sort(spans, None), word_pos, "right") % 2
                )
                if len(starts) and len(
                    positions := self.probe_places(query, doc_freqs, starts)
                ):
                    positions = positions[np.argsort(query[positions])]
                    positions = positions[
                        np.unique(posting_keys[positions], return_index=True)[1]
                    ]
                    probes = list(
                        zip(query[positions].tolist(), doc_freqs[positions].tolist())
                    )
                    max_freq = doc_freqs[
                        doc_freqs <= 2 * doc_freqs[positions].max()
                    ].max()
                    results.append(
                        (
                            row,
                            probes,
                            starts.tolist(),
                            query[doc_freqs == max_freq].min(),
                        )
                    )
            if results:
                selected_rows, *new_columns = rows_to_columns(results)
                excerpts = batch.select(["doc_id", "start", "shingles", "held"]).take(
                    list(selected_rows)
                )
                yield *excerpts.columns, *new_columns

    def possible_sources(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        index: SourceShingleIndex,
        candidates: list[int],
    ) -> Iterator[int]:
        """Yield the candidate sources that could match a passage at one of ``starts``.

        Applies the bound from :meth:`_within_reach` to each source separately, also penalising
        intervening source shingles that the query lacks. The filter has no false negatives.
        """
        distinct, inverse, counts = np.unique(
            query, return_inverse=True, return_counts=True
        )
        shingle_idx, entries = index.entries(distinct)
        rows = np.full(len(index.sources), -1)
        rows[candidates] = np.arange(len(candidates))
        rows = rows[index.owners[entries]]
        is_candidate = rows >= 0
        chunk_size = max(1, _CELLS_PER_BATCH // len(query))
        threshold = self.threshold
        shingle_idx = shingle_idx[is_candidate]
        entries = entries[is_candidate]
        chunk_ids, rows = np.divmod(rows[is_candidate], chunk_size)
        penalties = threshold * (counts[inverse] == 1)
        cum_penalties = penalties.cumsum()
        positions = np.arange(len(query))
        # Distance from each position to the end of the minimum-length passage at the next start.
        last_positions = np.append(starts + self.min_shingles - 1, len(query))
        min_extent = last_positions[starts.searchsorted(positions)] - positions
        # Offset each source's sums far enough below the previous source's to not affect its maxima.
        row_offset = 8 * len(query) + len(index.shingles)
        for chunk_id, first in enumerate(range(0, len(candidates), chunk_size)):
            chunk = candidates[first : first + chunk_size]
            selected = np.flatnonzero(chunk_ids == chunk_id)
            table = np.full((len(chunk), len(distinct)), -1, np.int32)
            table[rows[selected], shingle_idx[selected]] = entries[selected]
            table = table.take(inverse, axis=1).ravel()
            hits = np.flatnonzero(table >= 0)
            row = hits // len(query)
            entry = table[hits].astype(np.int64)
            pos = hits - row * len(query)
            gains = 1 - threshold + threshold * index.is_single[entry]
            sums = (
                (gains + penalties[pos]).cumsum()
                - cum_penalties[pos]
                - row_offset * row
            )
            start_scores = sums - gains - threshold * index.before[entry]
            end_scores = np.append(sums - threshold * index.through[entry], -np.inf)
            suffix_max = np.maximum.accumulate(end_scores[::-1])[::-1]
            is_possible = (
                suffix_max[hits.searchsorted(hits + min_extent[pos])]
                >= start_scores - _ROUNDING_TOLERANCE
            )
            yield from compress(chunk, np.bincount(row[is_possible]).tolist())

    def verify_tiles(self, batches: Batches, turns: tuple[int, int]):
        """Verify each tile's queries against its sources (``side`` -1), as in :meth:`verify`.

        A query is compared with an earlier source if the source contains one of its probes and the
        source's rank (``draw`` times the probe's frequency) is in the half-open range ``turns``.
        """
        overlap = self.shingle_words - 1
        for batch in batches:
            column_names = ["tile", "side", "doc_id", "start"]
            tiles, sides, doc_ids, offsets = (
                batch.select(column_names).to_pydict().values()
            )
            hashes, starts, probes = (
                list(_iter_row_arrays(batch[name]))
                for name in ("shingles", "starts", "probes")
            )
            draws = batch["draw"].fill_null(0).to_numpy()
            matches = []
            for _, group in groupby(range(len(batch)), tiles.__getitem__):
                rows = list(group)
                query_rows = [row for row in rows if sides[row] > 0]
                if len(query_rows) in (0, len(rows)):
                    continue
                index = SourceShingleIndex(hashes[rows[0] : query_rows[0]])
                for row in query_rows:
                    probe_idx, entries = index.entries(probes[row][:, 0])
                    hits = index.owners[entries]
                    ranks = draws[rows[0] + hits] * probes[row][probe_idx, 1]
                    candidates = np.flatnonzero(
                        np.bincount(hits[(ranks >= turns[0]) & (ranks < turns[1])])
                    )
                    candidates = [
                        n
                        for n in candidates.tolist()
                        if doc_ids[rows[0] + n] < doc_ids[row]
                    ]
                    if len(candidates) > 1:
                        candidates = self.possible_sources(
                            hashes[row], starts[row], index, candidates
                        )
                    query, offset = hashes[row].data, offsets[row]
                    for n in candidates:
                        source_id = doc_ids[rows[0] + n]
                        src_offset = offsets[rows[0] + n]
                        for run, similarity in self.similar_passages(
                            query, index.source(n)
                        ):
                            query_span = (
                                doc_ids[row],
                                offset + run.start,
                                offset + run.end + overlap,
                            )
                            source_span = (
                                src_offset + run.source_start,
                                src_offset + run.source_end + overlap,
                            )
                            matches.append(
                                (*query_span, source_id, *source_span, similarity)
                            )
            yield rows_to_columns(matches)
