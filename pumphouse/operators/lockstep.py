"""Find groups of outlets whose prices are identical and change in lockstep."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pumphouse.operators.joins import join_lookup
from pumphouse.schema import SERIES_KEY
from pumphouse.sources.scratch import materialise


def compute_quarter_signatures(
    prices: DataFrame, min_dates: int = 8, min_prices: int = 4
) -> DataFrame:
    """Hash each series' history per quarter; null if sparse or flat enough to match by chance."""
    price_path = F.col("path")
    is_eligible = (F.size(price_path) >= min_dates) & (
        F.size(F.array_distinct(price_path["price_rm"])) >= min_prices
    )
    digest = F.unhex(F.sha2(price_path.cast("string"), 256))
    return (
        prices.groupBy(*SERIES_KEY, F.trunc("price_date", "quarter"))
        .agg(
            F.sort_array(F.collect_list(F.struct("price_date", "price_rm"))).alias(
                "path"
            )
        )
        .select("outlet_id", F.when(is_eligible, digest).alias("signature"))
    )


def build_outlet_edges(signatures: DataFrame) -> DataFrame:
    """Build ``(node, parent)`` edges from each outlet to the minimum outlet id per signature.

    These star graphs connect the same outlets as all pairs would, with one edge per member.
    """
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(F.min("outlet_id").alias("parent"), F.max("outlet_id").alias("highest"))
        .filter(F.col("parent") < F.col("highest"))
    )
    return (
        join_lookup(signatures, shared_signatures, ["signature"])
        .select(F.col("outlet_id").alias("node"), "parent")
        .filter(F.col("node") > F.col("parent"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["parent"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    new_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(edges, min_neighbours, ["node"])
        .select(new_node.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialise the edges and observe convergence metrics, which decrease if any edge changes."""
    observation = Observation()
    id_sum = F.sum(F.col("node").cast("decimal(20,0)") + F.col("parent"))
    materialised = materialise(
        edges.observe(observation, F.count("*"), id_sum), "edges"
    )
    return materialised, observation.get


def connected_components(edges: DataFrame) -> DataFrame:
    """Update edges with ``node > parent`` until every parent is its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Even a long chain needs only logarithmically many iterations,
    and the number of edges never grows.
    """
    edges, metrics = _materialize_edges(edges)
    while True:
        edges, new_metrics = _materialize_edges(_small_star(_large_star(edges)))
        if new_metrics == metrics:
            return edges
        metrics = new_metrics


def find_lockstep_groups(prices: DataFrame) -> DataFrame:
    """Assign each outlet to a group: its connected component over shared quarterly signatures."""
    signatures = materialise(compute_quarter_signatures(prices), "signatures")
    members = connected_components(build_outlet_edges(signatures.dropna())).toDF(
        "outlet_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    outlet_groups = (
        signatures.select("outlet_id")
        .distinct()
        .join(members, "outlet_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "outlet_id"))
    )
    return join_lookup(outlet_groups, group_sizes, ["group_id"], "left").select(
        "outlet_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
