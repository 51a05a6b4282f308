"""Keys and column types shared by all tables.

A source publishes one feed for its outlets, and a series is one grade at one outlet. Data can be
heavily skewed by source, so no operator puts a source's prices in one task. After deduplication,
an outlet's row count is bounded by the date range, which makes it the unit of parallelism.
"""

SOURCE_KEY = ("source_id",)
OUTLET_KEY = ("source_id", "outlet_id")
SERIES_KEY = ("source_id", "outlet_id", "fuel_type")
SERIES_DATE_KEY = (*SERIES_KEY, "price_date")
OBSERVATION_KEY = (*SERIES_DATE_KEY, "price_rm")
SNAPSHOT_KEY = ("source_id", "snapshot_date")

PRICE_TYPE = "decimal(10,4)"

OBSERVATION_SCHEMA = "source_id bigint, outlet_id bigint, fuel_type string, price_date date, price_rm decimal(10,4)"

# Row lookups depend on the bucket count, so it must not change for an existing staging table.
NUM_OUTLET_BUCKETS = 8
