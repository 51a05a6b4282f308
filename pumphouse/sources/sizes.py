"""DataFrame size estimates for broadcast join decisions."""

from pyspark.sql import DataFrame

from pumphouse.sources.scratch import materialise


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes for stored data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialise_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialise a join's small side to get its actual size if it seems too large to broadcast.

    Spark greatly overestimates the output of filters, joins and aggregations. Relying on those
    estimates would cause an unnecessary shuffle of the large side.
    """
    return df if fits_broadcast(df) else materialise(df, "lookup")
