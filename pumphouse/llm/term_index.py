"""Inverted indexes for finding text spans with high weighted term overlap, with no false negatives."""

from collections.abc import Iterator, Sequence

import numpy as np

from pumphouse.llm.batches import balanced_ranges, sizes_to_offsets, expand_run_indices
from pumphouse.llm.latent_space import get_term_indices

_HITS_PER_BATCH = 1 << 14
_ROUNDING_TOLERANCE = 1e-6


class TermPositions:
    """Positional index of the terms in a text."""

    def __init__(self, text: np.ndarray):
        self.text, self.order = text, np.argsort(text)
        self.ordered = text[self.order]

    def ranges(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's start offset in ``order`` and its number of occurrences."""
        starts = np.searchsorted(self.ordered, terms)
        return starts, np.searchsorted(self.ordered, terms, "right") - starts

    def listed(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the concatenated text positions for the given :meth:`ranges`."""
        shifts = np.repeat(starts - sizes_to_offsets(counts)[:-1], counts)
        return self.order.take(shifts + np.arange(len(shifts)))


class TermIndex:
    """Inverted index of items by their rarer terms.

    An item's most common terms, up to the fraction ``max_common_weight`` of its TF-IDF weight, are
    assumed to match. The search window for an item is its length plus ``slack`` terms.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        answers: Sequence[np.ndarray],
        idf: np.ndarray,
        max_common_weight: float,
        slack: int,
    ):
        terms, weights = [], []
        for item in items:
            unique_terms, counts = np.unique(item, return_counts=True)
            order = np.argsort(term_idf := idf[get_term_indices(unique_terms)])
            item_weights = (counts * term_idf)[order] / (counts @ term_idf)
            is_rare = np.cumsum(item_weights) > max_common_weight
            terms.append(unique_terms[order][is_rare])
            weights.append(item_weights[is_rare])
        self.terms = np.concatenate(terms)
        self.shares = np.concatenate(weights)
        self.offsets = sizes_to_offsets([len(rare_terms) for rare_terms in terms])
        # Each hit is bit-packed into one integer that sorts by item, then position, then term index.
        item_ids, term_indices = expand_run_indices(np.diff(self.offsets))
        self.term_bits = int(term_indices.max(initial=0)).bit_length()
        self.tags = item_ids << 32 + self.term_bits | term_indices
        self.granted = 1 - np.array([rare_weights.sum() for rare_weights in weights])
        self.reach = slack + np.array([len(item) for item in items])
        # An answer is matched by its four rarest terms and their offsets from its start.
        self.steps = np.stack(
            [
                np.resize(np.argsort(-idf[get_term_indices(answer)]), 4)
                for answer in answers
            ]
        )
        self.marks = np.stack(
            [answer[offsets] for answer, offsets in zip(answers, self.steps)]
        )

    def matches(
        self, text: np.ndarray, min_score: float, min_score_with_answer: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate item ids and positions, at least one per span with enough of an item's weight."""
        text_index = TermPositions(text)
        starts, counts = text_index.ranges(self.terms)
        anchor_starts, anchor_counts = text_index.ranges(self.marks[:, 0])
        hits_per_item = np.diff(sizes_to_offsets(counts)[self.offsets]) + anchor_counts
        for low, high in balanced_ranges(hits_per_item, _HITS_PER_BATCH):
            item_ids = np.repeat(np.arange(low, high), anchor_counts[low:high])
            positions = (
                text_index.listed(anchor_starts[low:high], anchor_counts[low:high])
                - self.steps[item_ids, 0]
            )
            text_terms = text.take(
                positions[:, None] + self.steps[item_ids], mode="clip"
            )
            answer_keys = np.sort(
                ((item_ids << 32) + positions)[
                    (text_terms == self.marks[item_ids]).all(axis=1)
                ]
            )

            batch = slice(self.offsets[low], self.offsets[high])
            positions = text_index.listed(starts[batch], counts[batch])
            hits = np.sort(
                np.repeat(self.tags[batch], counts[batch]) | positions << self.term_bits
            )
            keys = hits >> self.term_bits
            term_indices = hits & (1 << self.term_bits) - 1
            item_ids = keys >> 32
            prefix_sums = np.append(
                0, np.cumsum(self.shares[self.offsets[item_ids] + term_indices])
            )
            window_sizes = self.reach[item_ids]
            scores = (
                prefix_sums[np.searchsorted(keys, keys + window_sizes)]
                - prefix_sums[:-1]
                + self.granted[item_ids]
            )
            candidates = np.flatnonzero(
                scores >= min(min_score, min_score_with_answer) - _ROUNDING_TOLERANCE
            )
            keys = keys[candidates]
            window_sizes = window_sizes[candidates]
            left, right = np.searchsorted(
                answer_keys, [keys - window_sizes, keys + window_sizes + 1]
            )
            yield np.divmod(
                keys[
                    (left < right)
                    | (scores[candidates] >= min_score - _ROUNDING_TOLERANCE)
                ],
                1 << 32,
            )
