"""Join and union helpers that are not built into Spark."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import CUMULATIVE_FRAME, quoted_col
from pumphouse.schema import OUTLET_KEY, SOURCE_KEY
from pumphouse.sources.sizes import (
    estimated_bytes,
    fits_broadcast,
    materialise_for_size_estimate,
)

MAX_SALTS = 32
# Salting replicates the lookup. Cap the replicated size at this fraction of the other side's size.
MAX_SALTING_OVERHEAD = 0.25

_ROW_ID_COLUMNS = ("outlet_id", "price_date", "notice_id", "run_at")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, handling skewed join keys.

    Lookups such as the sources' settings grow with the data, so they are broadcast only while
    they are small. Otherwise each key is salted across up to ``MAX_SALTS`` tasks, which adaptive
    execution splits further if needed. The salt is a hash of the row's ids, not a random number,
    so task retries are deterministic. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    lookup = materialise_for_size_estimate(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)

    max_replicas = (
        estimated_bytes(df) * MAX_SALTING_OVERHEAD / (estimated_bytes(lookup) + 1)
    )
    num_salts = max(1, min(MAX_SALTS, int(max_replicas)))
    id_cols = [
        name for name in df.columns if name in _ROW_ID_COLUMNS and name not in keys
    ] or ["*"]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*id_cols), F.lit(num_salts)))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup_by_outlet(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    outlet_ids: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_lookup`, preserving the partitioning of ``df`` by outlet.

    A lookup too large to broadcast is first joined to the distinct outlets of ``outlet_ids``, a
    cheap table covering every outlet in ``df``. The final join then avoids shuffling ``df``.
    """
    lookup = materialise_for_size_estimate(lookup)
    if fits_broadcast(lookup):
        return join_lookup(df, lookup, keys, how)
    outlet_keys = list(dict.fromkeys([*OUTLET_KEY, *keys]))
    outlet_lookup = join_lookup(
        outlet_ids.select(*outlet_keys).distinct(), lookup, keys
    )
    typed_lookup = outlet_lookup.withColumns(
        {name: F.col(name).cast("long") for name in OUTLET_KEY}
    )
    return df.join(typed_lookup, outlet_keys, how)


def filter_by_keys(
    df: DataFrame, allowed: DataFrame, keys: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Return the rows whose keys are non-null and appear in ``allowed``, preserving column order.

    If the allowed keys are too many to broadcast, there are usually few excluded ones. Finding
    those scans only the key columns, and anti-joining on them avoids shuffling the full rows.
    """
    df = df.dropna(subset=list(keys))
    allowed = materialise_for_size_estimate(allowed.select(*keys))
    if fits_broadcast(allowed):
        filtered = join_lookup(df, allowed, keys, "left_semi")
    else:
        excluded = df.select(*keys).distinct().join(allowed, list(keys), "left_anti")
        filtered = join_lookup(df, excluded, keys, "left_anti")
    return filtered.select(*map(quoted_col, df.columns))


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each row to the latest history row for its key as of ``time_col``; nulls if none.

    The two sides are unioned into one timeline per key, so the cost is one sort, not a comparison
    of all pairs. ``history`` must have one row per key and time. If ``df`` may be heavily skewed,
    pass only its distinct keys and times and join the result back with :func:`join_lookup`.
    """
    value_cols = [name for name in history.columns if name not in keys]
    history_structs = history.select(
        *keys,
        F.col(history_time_col).alias("_time"),
        F.struct(*value_cols).alias("_known")
    )
    timeline = df.withColumn("_time", F.col(time_col)).unionByName(
        history_structs, allowMissingColumns=True
    )
    is_left_row = F.col("_known").isNull()
    tiebreaker = is_left_row.desc() if strictly_before else is_left_row.asc()
    window = (
        Window.partitionBy(*keys)
        .orderBy("_time", tiebreaker)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        timeline.withColumn("_match", F.last("_known", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "_match.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_counts(per_source: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column per keyword argument with each source's row count in that table."""
    for name, df in tables.items():
        counts = df.groupBy(*SOURCE_KEY).agg(F.count("*").alias(name))
        per_source = per_source.join(counts, list(SOURCE_KEY), "left")
    return per_source.fillna(0, list(tables))
