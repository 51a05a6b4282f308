"""Group near-duplicate embeddings using Euclidean p-stable locality-sensitive hashing (LSH).

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004). For unit vectors, high cosine similarity implies small Euclidean distance.
Randomly offset and quantised Gaussian projections therefore tend to hash similar vectors to the
same bucket in at least one table. Exact similarity is computed only for vectors sharing a bucket.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.llm.batches import (
    Batches,
    matrix_to_lists,
    map_batches,
    expand_run_indices,
)
from pumphouse.llm.components import find_connected_components, union_components
from pumphouse.llm.tiles import (
    assign_tiles,
    map_tiles,
    pick_anchors,
    find_shared_buckets,
    iter_candidate_pairs,
)
from pumphouse.llm.words import combine_hashes, mix64
from pumphouse.sources.scratch import materialise

_VECTORS_PER_BATCH = 512
# Expected number of collisions with unrelated vectors, per vector and hash table.
_RANDOM_COLLISION_RATE = 1 / 8


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the L2-normalised vectors as a float64 matrix, zero-padded to the longest vector."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[expand_run_indices(sizes)] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class StableHashing:
    """LSH parameters and batch kernels for finding pairs that meet a cosine similarity threshold.

    Each hash table uses at least ``projections`` projections. The number of tables is chosen to
    find a pair at the threshold with probability ``recall``; more similar pairs have higher recall.
    ``cell_width`` is a multiple of the Euclidean distance at the threshold, and ``block_size`` is
    the number of vectors per block within a bucket.
    """

    threshold: float = 0.93
    recall: float = 0.99
    projections: int = 12
    cell_width: float = 4.0
    block_size: int = 512
    _directions: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, compare=False
    )

    @property
    def _reach(self) -> float:
        """The Euclidean distance between unit vectors at the similarity threshold."""
        return math.sqrt(max(2 - 2 * self.threshold, 1e-9))

    def _same_cell(self, distance: float) -> float:
        """Return the single-projection collision probability for vectors ``distance`` apart."""
        width = self.cell_width * self._reach / distance
        boundary_prob = math.sqrt(2 / math.pi) / width * -math.expm1(-(width**2) / 2)
        return math.erf(width / math.sqrt(2)) - boundary_prob

    @property
    def tables(self) -> int:
        """The number of hash tables required to reach the target recall."""
        collision_prob = self._same_cell(self._reach) ** self.projections
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def sized_for(self, n_vectors: int) -> "StableHashing":
        """Return a copy sized to limit random collisions among ``n_vectors`` at the same recall."""
        min_projections = math.log(
            _RANDOM_COLLISION_RATE / max(n_vectors, 1), self._same_cell(math.sqrt(2))
        )
        return replace(
            self, projections=max(self.projections, math.ceil(min_projections))
        )

    def buckets(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every hash table, salted to keep scopes separate."""
        dim = unit_vectors.shape[1]
        n_projections = self.projections * self.tables
        if dim not in self._directions:
            # Matrices for all dimensions share their leading rows, so padding cannot change buckets.
            self._directions[dim] = np.random.default_rng(0).standard_normal(
                (dim, n_projections)
            )
        width = self.cell_width * self._reach
        offsets = np.random.default_rng(1).random(n_projections)
        cells = np.floor(unit_vectors @ self._directions[dim] / width + offsets).astype(
            np.int64
        )
        salts = mix64((scopes[:, None] + np.arange(self.tables)).view(np.uint64))
        parts = np.split(cells.view(np.uint64), self.projections, axis=1)
        return combine_hashes([salts, *parts]).view(np.int64)

    def hash_vectors(self, batches: Batches):
        """Yield the id and LSH buckets of each vector."""
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch[start : start + _VECTORS_PER_BATCH]
                buckets = self.buckets(
                    _normalize_vectors(chunk["embedding"]), chunk["scope"].to_numpy()
                )
                yield chunk["id"], matrix_to_lists(buckets)

    def join_anchors(self, batches: Batches):
        """Assign each vector to its anchor's group if it is within half the threshold angle.

        Other vectors use their own id as the group. By the triangle inequality, every pair in a
        group meets the similarity threshold.
        """
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12
        for batch in batches:
            cosines = np.vecdot(
                _normalize_vectors(batch["embedding"]),
                _normalize_vectors(batch["centre"]),
            )
            groups = np.where(cosines > half_angle_cosine, batch["anchor"], batch["id"])
            yield batch["id"], groups, batch["copies"]

    def link(self, batches: Batches):
        """Yield each vector's cross-group edge count and lowest connected id per batch of tiles."""
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["embedding"])
            copies = batch["copies"].to_numpy()
            groups = batch["group"].to_numpy()
            ids, id_indices = np.unique(batch["id"].to_numpy(), return_inverse=True)
            n_links = np.zeros(len(ids), np.int64)
            labels = np.arange(len(ids))
            # Rehashing is cheaper than shuffling the buckets, which are larger than the vectors.
            for left, right in iter_candidate_pairs(
                batch, self.buckets(unit_vectors, batch["scope"].to_numpy())
            ):
                is_match = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= self.threshold
                )
                is_match &= groups[left] != groups[right]
                left, right = left[is_match], right[is_match]
                np.add.at(n_links, id_indices[left], copies[right])
                np.add.at(n_links, id_indices[right], copies[left])
                union_components(labels, id_indices[left], id_indices[right])
            has_links = n_links > 0
            yield ids[has_links], n_links[has_links], ids[labels[has_links]]


def _is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is finite, non-zero and null-free. Spark orders NaN above infinity."""
    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector_col, F.isnull)


def _find_similarity_edges(
    distinct_vectors: DataFrame, lsh: StableHashing
) -> DataFrame:
    """Return rows of ``id``, a partial ``n_links`` count and a connected id in ``lowest``."""
    max_scope_size = (
        distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()[0]
    )
    lsh = lsh.sized_for(max_scope_size or 0)
    vectors = distinct_vectors.drop("digest")
    hashed = map_batches(vectors, lsh.hash_vectors, "id long, buckets array<long>")
    bucket_members = find_shared_buckets(hashed.withColumn("weight", F.lit(1)))

    def find_cross_group_edges(groups: DataFrame | None) -> DataFrame:
        tiles = assign_tiles(bucket_members, lsh.block_size, groups).join(vectors, "id")
        return map_tiles(tiles, lsh.link, "id long, n_links long, lowest long")

    if (anchors := pick_anchors(bucket_members, lsh.block_size)) is None:
        return find_cross_group_edges(None)
    anchor_vectors = vectors.select("id", "embedding").toDF("anchor", "centre")
    pairs = anchors.join(vectors, "id").join(anchor_vectors, "anchor")
    groups = materialise(
        map_batches(pairs, lsh.join_anchors, "id long, group long, copies long"),
        "groups",
    )
    group_sizes = materialise(
        groups.groupBy("group").agg(F.sum("copies").alias("size")), "group-sizes"
    )
    intra_group_edges = groups.join(group_sizes, "group").select(
        "id", F.col("size") - F.col("copies"), "group"
    )
    return find_cross_group_edges(groups.drop("copies")).union(intra_group_edges)


def group_duplicate_embeddings(
    embeddings: DataFrame, lsh: StableHashing = StableHashing()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector. Rows with the
    same ``label`` are linked if their ``embedding`` cosine similarity is at least the threshold.
    The lowest id in a component is its ``component_id`` and is marked ``kept``. Identical vectors
    are deduplicated first and weighted by their count, and links are counted locally as they are
    found.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate ids are
    reduced to the row with the greatest label and vector, and rows with a null id are dropped.
    Empty input produces an empty result.
    """
    # Identify each (label, vector) pair by two 64-bit hashes.
    digest = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")
    )
    vectors = materialise(
        embeddings.dropna(subset="vec_id")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
        .select(
            "vec_id",
            "embedding",
            F.xxhash64("label", F.size("embedding")).alias("scope"),
            F.when(F.isnotnull("label") & _is_valid_vector("embedding"), digest).alias(
                "digest"
            ),
        ),
        "vectors",
    )
    distinct_vectors = materialise(
        vectors.dropna(subset="digest")
        .groupBy("digest", "scope")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    link_counts = (
        _find_similarity_edges(distinct_vectors, lsh)
        .groupBy("id", "lowest")
        .agg(F.sum("n_links").alias("n_links"))
    )
    edges = materialise(link_counts, "links")
    components_by_digest = (
        distinct_vectors.join(
            edges.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(find_connected_components(edges.select("id", "lowest")), "id", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return (
        vectors.join(components_by_digest, "digest", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
