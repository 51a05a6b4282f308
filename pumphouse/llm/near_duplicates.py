"""Group near-duplicate documents using MinHash LSH and odd sketches.

MinHash banding generates candidate pairs. An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient
Estimation for High Similarities Using Odd Sketches", 2014) compresses all MinHash samples into one
parity bitmap. Equal samples cancel in the XOR of two sketches, so its population count estimates
high similarities about as accurately as the full signature, in a sixteenth of the space. Only pairs
that pass this prefilter are verified with an exact Jaccard comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.columns import quoted_col
from pumphouse.llm.batches import (
    Batches,
    matrix_to_lists,
    lists_to_matrix,
    map_batches,
    rebatch_by_bytes,
    select_texts,
)
from pumphouse.llm.components import find_connected_components, union_components
from pumphouse.llm.tiles import (
    TILE_COLUMNS,
    TILE_SCHEMA,
    assign_tiles,
    map_tiles,
    pick_anchors,
    find_shared_buckets,
    iter_candidate_pairs,
)
from pumphouse.llm.words import combine_hashes, mix64, shingles, split_words
from pumphouse.sources.scratch import materialise

_SHINGLES_PER_BATCH = 256
# Number of shingles that adds one to a document's weight when sizing blocks.
_SHINGLES_PER_WEIGHT = 2048
# The prefilter accepts estimates up to this many standard errors below the threshold.
_SCREEN_MARGIN = 4.5


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class OddSketches:
    """Similarity threshold, signature sizes and batch kernels for near-duplicate detection.

    The number of bands keeps the false negative rate at the threshold within ``miss_rate``. A lower
    threshold requires more ``samples`` or fewer ``band_samples``. ``block_size`` is the number of
    short documents per block within a bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 5e-5
    samples: int = 512
    sketch_bits: int = 1024
    band_samples: int = 8
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples:
            raise ValueError(
                f"{self.samples} samples are too few for {self.bands} bands."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands required to meet ``miss_rate``."""
        band_miss_prob = 1 - self.threshold**self.band_samples
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def shingle_sets(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the sorted distinct shingles of each text."""
        return [
            _sorted_unique(text_shingles)
            for chunk in rebatch_by_bytes([batch])
            for text_shingles in shingles(
                split_words(chunk["text"]), self.shingle_words
            ).per_text()
        ]

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            mix64(np.arange(self.samples, dtype=np.uint64), seed=1).astype(np.uint32)
            | 1
        )

    def _minima(self, shingle_set: np.ndarray) -> np.ndarray:
        minhashes = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        # Force hashes to be odd: odd multipliers permute the odd integers, whereas a zero hash
        # would be the minimum under every permutation.
        odd_hashes = shingle_set.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            chunk = odd_hashes[start : start + _SHINGLES_PER_BATCH]
            np.minimum(
                minhashes,
                (chunk[:, None] * self._permutations).min(axis=0),
                out=minhashes,
            )
        return minhashes

    def sign(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle set's bucket per band and its odd sketch packed into 64-bit words."""
        sample_prefixes = np.arange(self.samples, dtype=np.uint64) << 32
        samples = mix64(
            np.stack([self._minima(shingle_set) for shingle_set in shingle_sets])
            | sample_prefixes
        )
        banded_samples = samples[:, : self.bands * self.band_samples]
        buckets = combine_hashes(np.split(banded_samples, self.band_samples, axis=1))
        bit_indices = (samples % self.sketch_bits).astype(np.int64)
        flip_counts = np.stack(
            [
                np.bincount(indices, minlength=self.sketch_bits)
                for indices in bit_indices
            ]
        )
        return buckets.view(np.int64), np.packbits(flip_counts & 1, axis=1).view(
            np.int64
        )

    def estimate(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity between two arrays of sketches."""
        odd_fraction = (
            np.bitwise_count((left_sketches ^ right_sketches).view(np.uint64)).sum(1)
            / self.sketch_bits
        )
        parity_bias = np.maximum(1 - 2 * odd_fraction, 1 / self.sketch_bits)
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)

    @cached_property
    def lowest_plausible(self) -> float:
        """The prefilter cutoff. Pairs with a lower estimate almost certainly miss the threshold."""
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        return self.threshold - _SCREEN_MARGIN * math.sqrt(
            sketch_variance + sampling_variance
        )

    def _plausible_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sketches = lists_to_matrix(batch["sketch"])
        groups = batch["group"].to_numpy()
        for left, right in iter_candidate_pairs(
            batch, lists_to_matrix(batch["buckets"])
        ):
            is_candidate = (
                self.estimate(sketches[left], sketches[right]) >= self.lowest_plausible
            )
            is_candidate &= groups[left] != groups[right]
            yield left[is_candidate], right[is_candidate]

    def signatures(self, batches: Batches):
        """Yield each document's id, shingle count, shingle set digest, LSH buckets and sketch."""
        for batch in rebatch_by_bytes(batches, budget=1 << 17):
            shingle_sets = self.shingle_sets(batch)
            digests = [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in shingle_sets
            ]
            buckets, sketches = self.sign(shingle_sets)
            yield batch["doc_id"], [*map(len, shingle_sets)], digests, matrix_to_lists(
                buckets
            ), matrix_to_lists(sketches)

    def screen(self, batches: Batches):
        """Yield the tile rows whose sketch is similar to one from another group in the tile."""
        for batch in batches:
            has_candidate = np.zeros(len(batch), bool)
            for left, right in self._plausible_pairs(batch):
                has_candidate[left] = has_candidate[right] = True
            yield batch.select(TILE_COLUMNS).filter(has_candidate).columns

    def confirm(self, batches: Batches):
        """Yield cross-group edges verified by exact Jaccard, skipping already connected pairs."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
            n_common = len(np.intersect1d(left_set, right_set, assume_unique=True))
            return denominator * n_common >= numerator * (
                len(left_set) + len(right_set) - n_common
            )

        for batch in batches:
            shingle_sets = self.shingle_sets(batch)
            groups, group_indices = np.unique(
                batch["group"].to_numpy(), return_inverse=True
            )
            labels = np.arange(len(groups))
            for left, right in self._plausible_pairs(batch):
                is_disconnected = (
                    labels[group_indices[left]] != labels[group_indices[right]]
                )
                for i, j in zip(
                    left[is_disconnected].tolist(), right[is_disconnected].tolist()
                ):
                    still_disconnected = (
                        labels[group_indices[i]] != labels[group_indices[j]]
                    )
                    if still_disconnected and meets_threshold(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        union_components(labels, group_indices[[i]], group_indices[[j]])
            is_non_root = groups[labels] < groups
            yield groups[is_non_root], groups[labels[is_non_root]]


def _find_duplicate_edges(
    bucket_members: DataFrame, candidates: DataFrame, lsh: OddSketches
) -> DataFrame:
    """Return materialised edges from ``id`` to a lower ``group`` that span each duplicate group."""

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        edges = map_tiles(
            tiles.join(candidates, "id"), lsh.confirm, "id long, group long"
        )
        return materialise(edges, "links")

    def find_cross_group_edges(groups: DataFrame | None) -> DataFrame:
        tiles = assign_tiles(bucket_members, lsh.block_size, groups).join(
            candidates.drop("text"), "id"
        )
        return verify_candidates(map_tiles(tiles, lsh.screen, TILE_SCHEMA))

    if (anchors := pick_anchors(bucket_members, lsh.block_size)) is None:
        return find_cross_group_edges(None)
    # Pair each member with its anchor in a two-row tile.
    pairs = anchors.select("id", F.explode(F.array("id", "anchor"))).toDF("tile", "id")
    tile_defaults = {
        "side": F.lit(0).cast("byte"),
        "bucket": F.lit(None).cast("long"),
        "group": F.col("id"),
    }
    groups = verify_candidates(pairs.withColumns(tile_defaults))
    return groups.union(find_cross_group_edges(groups))


def group_near_duplicates(
    documents: DataFrame, lsh: OddSketches = OddSketches()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document. Documents
    are linked if the Jaccard similarity of their word shingle sets is at least the threshold. The
    lowest id in a component is its ``component_id`` and is marked ``kept``. Documents with
    identical shingle sets are deduplicated first, using map-side aggregation.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words
    have no shingles and are never linked. Rows with the same id are treated as copies and produce
    one row, and rows with a null id are dropped. Empty input produces an empty result.
    """
    texts = select_texts(documents).dropna(subset="doc_id")
    schema = "id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>"
    signatures = materialise(map_batches(texts, lsh.signatures, schema), "signatures")
    signature_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    ]
    distinct_signatures = materialise(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *signature_aggs),
        "distinct-sets",
    )
    weight = (F.col("n_shingles") / _SHINGLES_PER_WEIGHT + 1).cast("int")
    bucket_members = find_shared_buckets(
        distinct_signatures.withColumn("weight", weight)
    )
    candidates = materialise(
        distinct_signatures.join(bucket_members.select("id").distinct(), "id")
        .join(texts.withColumnRenamed("doc_id", "id"), "id")
        .select("id", "buckets", "sketch", "text")
        .dropDuplicates(["id"]),
        "suspects",
    )
    components = find_connected_components(
        _find_duplicate_edges(bucket_members, candidates, lsh)
    )
    components_by_digest = distinct_signatures.join(components, "id", "left").select(
        "digest", F.coalesce("component_id", "id").alias("component_id")
    )
    return (
        signatures.join(components_by_digest, "digest", "left")
        .groupBy(F.col("id").alias("doc_id"))
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, lsh: OddSketches = OddSketches()
) -> DataFrame:
    """Return the documents kept by :func:`group_near_duplicates`, deduplicated, with all columns.

    Rows with a null id are retained, one per distinct text.
    """
    duplicate_ids = (
        group_near_duplicates(documents, lsh).filter(~F.col("kept")).select("doc_id")
    )
    deduplicated = documents.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return deduplicated.select(*map(quoted_col, documents.columns))
