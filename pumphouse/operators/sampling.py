"""Deterministic outlet-level sampling, stratified by region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.columns import quoted_col
from pumphouse.operators.joins import join_lookup
from pumphouse.operators.regions import with_region
from pumphouse.operators.slices import SlicedGroups


def sample_outlets_by_region(
    feed: DataFrame, outlets: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return every outlet in the feed with its ``region`` and an ``is_drawn`` sampling flag.

    Each region contributes exactly ``ceil(outlet count / downsample_factor)`` outlets, taken in
    seeded hash order. For a given seed, a region's sample therefore depends only on its outlet IDs.
    """
    population = with_region(feed.select("outlet_id").dropna().distinct(), outlets)
    sort_keys = [F.xxhash64(F.lit(seed), "outlet_id"), "outlet_id"]
    region_groups = SlicedGroups.cut(population, ["region"], sort_keys)
    region_counts = region_groups.rows().groupBy("region").count()
    is_sampled = (F.col("position") - 1) * downsample_factor < F.col("count")
    return join_lookup(
        region_groups.with_position("position").rows(), region_counts, ["region"]
    ).select("outlet_id", "region", is_sampled.alias("is_drawn"))


def sample_feed(feed: DataFrame, outlet_selection: DataFrame) -> DataFrame:
    """Return all rows of the sampled outlets unmodified, so every sampled series is complete."""
    sampled_outlets = outlet_selection.filter("is_drawn").select("outlet_id")
    return join_lookup(feed, sampled_outlets, ["outlet_id"], "left_semi").select(
        *map(quoted_col, feed.columns)
    )


def describe_sample(outlet_selection: DataFrame, sample: DataFrame) -> DataFrame:
    """Return total and sampled outlet counts, sampled IDs and the sampled row count per region."""
    sampled_id = F.when(F.col("is_drawn"), F.col("outlet_id"))
    return (
        outlet_selection.join(sample.groupBy("outlet_id").count(), "outlet_id", "left")
        .groupBy("region")
        .agg(
            F.count("*").alias("outlets"),
            F.count(sampled_id).alias("sampled_outlets"),
            F.sort_array(F.collect_list(sampled_id)).alias("sampled_ids"),
            F.zeroifnull(F.sum("count")).alias("sampled_rows"),
        )
    )
