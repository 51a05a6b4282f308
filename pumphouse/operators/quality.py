"""Data quality checks on the fact table, and the quality gate that controls publication."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumphouse.functions.columns import series_window
from pumphouse.functions.display import format_money
from pumphouse.operators.joins import join_lookup_by_outlet, join_lookup
from pumphouse.schema import OBSERVATION_KEY, SOURCE_KEY
from pumphouse.settings import DEFAULT_LIMITS, MAX_GAP_DAYS, QualityLimits

ERROR = "error"
WARN = "warn"

RUN_KEYS = ("source_id", "run_at")
RESULT_SCHEMA = (
    "source_id bigint, run_at timestamp, check_name string, severity string, "
    "description string, failing_rows bigint, passed boolean"
)


@dataclass(frozen=True)
class QualityCheck:
    """A data quality rule evaluated per feed.

    ``failing_rows`` aggregates the feed's fact rows, and the check passes when it is zero. It and
    ``description`` may reference the feed's limits and ``as_of`` date as columns. ``when_empty``
    is the failure count for an empty feed. Only a failed ``ERROR`` check can block publication.
    """

    name: str
    severity: str
    description: Column
    failing_rows: Column
    when_empty: int = 0


def _is_out_of_band() -> Column:
    price = F.col("price_rm")
    return (price < F.col("price_min_rm")) | (price > F.col("price_max_rm"))


def _is_future() -> Column:
    return F.col("price_date") > F.col("as_of")


def is_large_move() -> Column:
    """Return whether the absolute ``change_rm`` exceeds the row's ``max_weekly_move_rm``."""
    return F.abs("change_rm") > F.col("max_weekly_move_rm")


def _exceeds_max_gap(max_gap_days: int) -> Column:
    return F.col("days_since_prev") > max_gap_days


def _has_same_date_at_offset(offset: int, scope: Sequence[str] = ()) -> Column:
    return (
        F.lead("price_date", offset)
        .over(series_window(scope))
        .eqNullSafe(F.col("price_date"))
    )


def standard_checks(max_gap_days: int = MAX_GAP_DAYS) -> list[QualityCheck]:
    """Return the eight checks applied to every run. A value exactly at a limit passes."""
    is_incomplete = (
        F.isnull("price_date") | F.isnull("fuel_type") | F.isnull("price_rm")
    )
    days_overdue = F.datediff("as_of", "price_date") - F.col(
        "max_days_since_latest"
    ).cast("long")
    return [
        QualityCheck(
            "not_null_core_fields",
            ERROR,
            F.lit("No observation lacks its date, grade or price."),
            F.count_if(is_incomplete),
        ),
        QualityCheck(
            "unique_grain",
            ERROR,
            F.lit("A series has a single price on any date."),
            F.count_if("is_second_of_date"),
        ),
        QualityCheck(
            "non_empty_fact",
            ERROR,
            F.lit("The feed gave at least one price."),
            (F.count("*") == 0).cast("long"),
            when_empty=1,
        ),
        QualityCheck(
            "price_within_plausible_range",
            ERROR,
            F.format_string(
                "A litre costs at least %s and at most %s.",
                format_money(F.col("price_min_rm")),
                format_money(F.col("price_max_rm")),
            ),
            F.count_if(_is_out_of_band()),
        ),
        QualityCheck(
            "chronological_integrity",
            ERROR,
            F.lit("Every price had taken effect by the day of the run."),
            F.count_if(_is_future()),
        ),
        QualityCheck(
            "source_freshness",
            ERROR,
            F.format_string(
                "The feed has a price from the last %s days.", "max_days_since_latest"
            ),
            (F.min(days_overdue) > 0).cast("long"),
        ),
        QualityCheck(
            "implausible_weekly_move",
            WARN,
            F.format_string(
                "A price moves by at most %s.",
                format_money(F.col("max_weekly_move_rm")),
            ),
            F.count_if(is_large_move()),
        ),
        QualityCheck(
            "reporting_gaps",
            WARN,
            F.lit(f"Each price follows the one before within {max_gap_days} days."),
            F.count_if(_exceeds_max_gap(max_gap_days)),
        ),
    ]


def _limit_columns(defaults: QualityLimits) -> dict[str, Column]:
    return {
        name: F.coalesce(name, F.lit(value)) for name, value in asdict(defaults).items()
    }


def resolve_source_limits(
    sources: DataFrame, defaults: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each source's limits, filling nulls with the defaults."""
    limits = _limit_columns(defaults)
    return sources.select(*SOURCE_KEY, *limits).withColumns(limits)


def with_limits(
    df: DataFrame, sources: DataFrame, defaults: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Join each row to its source's limits, using the defaults for unmatched sources."""
    limits = _limit_columns(defaults)
    return join_lookup(
        df, sources.select(*SOURCE_KEY, *limits), SOURCE_KEY, "left"
    ).withColumns(limits)


def _with_flags_and_limits(
    fact: DataFrame,
    flags: dict[str, Column],
    feeds: DataFrame,
    feed_key: Sequence[str],
    raw: DataFrame | None,
) -> DataFrame:
    """Add window ``flags`` and feed limits to fact rows, preserving partitioning by outlet."""
    return join_lookup_by_outlet(
        fact.withColumns(flags), feeds, feed_key, fact if raw is None else raw
    )


def evaluate_checks(
    fact: DataFrame,
    feeds: DataFrame,
    scope: Sequence[str] = (),
    checks: Sequence[QualityCheck] | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Return one result row per feed and check, computed in a single pass over the fact table.

    ``feeds`` has one row per feed to validate, with its source, ``scope`` columns, limits and
    ``as_of`` date. Duplicate dates are detected from the rows rather than a precomputed column,
    so a fact table corrupted after it was built also fails.

    If ``fact`` is not materialised, pass the ``raw`` rows it is derived from. The outlet keys are
    then read from ``raw``, which avoids recomputing ``fact``.
    """
    checks = standard_checks() if checks is None else checks
    feed_key = [*SOURCE_KEY, *scope]
    flags = {
        "is_second_of_date": _has_same_date_at_offset(-1, scope)
        & ~_has_same_date_at_offset(-2, scope)
    }
    failure_counts = (
        _with_flags_and_limits(fact, flags, feeds, feed_key, raw)
        .groupBy(*feed_key)
        .agg(*[check.failing_rows.alias(check.name) for check in checks])
    )
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            check.description.alias("description"),
            F.coalesce(check.name, F.lit(check.when_empty))
            .cast("long")
            .alias("failing_rows"),
        )
        for check in checks
    ]
    return (
        feeds.join(failure_counts, feed_key, "left")
        .select(*feed_key, F.inline(F.array(*result_structs)))
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def find_violations(
    fact: DataFrame,
    sources: DataFrame,
    as_of: date,
    max_gap_days: int = MAX_GAP_DAYS,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Return the failing fact rows for the given sources, once per failed check.

    See :func:`evaluate_checks` for ``raw``.
    """
    failure_conditions = {
        "unique_grain": F.col("shares_date"),
        "price_within_plausible_range": _is_out_of_band(),
        "chronological_integrity": _is_future(),
        "implausible_weekly_move": is_large_move(),
        "reporting_gaps": _exceeds_max_gap(max_gap_days),
    }
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            failure_conditions[check.name].alias("is_broken"),
        )
        for check in standard_checks()
        if check.name in failure_conditions
    ]
    flags = {"shares_date": _has_same_date_at_offset(-1) | _has_same_date_at_offset(1)}
    return (
        _with_flags_and_limits(
            fact, flags, resolve_source_limits(sources), SOURCE_KEY, raw
        )
        .withColumn("as_of", F.lit(as_of))
        .filter(F.greatest(*failure_conditions.values()))
        .select("*", F.inline(F.array(*result_structs)))
        .filter("is_broken")
        .select(
            *OBSERVATION_KEY, "check_name", "severity", "change_rm", "days_since_prev"
        )
    )


def evaluate_quality_gate(
    results: DataFrame, sources: DataFrame, expected_checks: int = 8
) -> DataFrame:
    """Aggregate check results per run and flag whether the source's publication is blocked.

    A failed error check blocks unless the source disables ``fail_on_error``. Warnings never block.
    """
    is_failed = ~F.col("passed")
    is_error = F.col("severity") == ERROR
    run_counts = results.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("checks"),
        F.count_if("passed").alias("checks_passed"),
        F.count_if(is_failed & is_error).alias("failed_errors"),
        F.count_if(is_failed & ~is_error).alias("failed_warnings"),
    )
    return with_limits(run_counts, sources).select(
        *run_counts.columns,
        (F.col("checks") >= expected_checks).alias("complete"),
        ((F.col("failed_errors") > 0) & F.col("fail_on_error")).alias("blocked"),
    )


def summarise_checks(
    results: DataFrame, sources: DataFrame, checks: Sequence[QualityCheck] | None = None
) -> DataFrame:
    """Summarise a run by check: failing source and row counts, and the source with most failures.

    ``status`` is 'PASS' or the severity in upper case. ``position`` puts failed errors first, then
    failed warnings, and otherwise preserves the order of the checks.
    """
    checks = standard_checks() if checks is None else checks
    check_names = F.lit([check.name for check in checks])
    failures = with_limits(results.filter(~F.col("passed")), sources)
    # Add a placeholder row with a null source per check so checks without failures still appear.
    placeholders = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(check_names)
    )
    totals = (
        failures.unionByName(placeholders.toDF("check_name"), allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            F.count("source_id").alias("sources_failed"),
            F.count_if((F.col("severity") == ERROR) & F.col("fail_on_error")).alias(
                "blocked"
            ),
            F.zeroifnull(F.sum("failing_rows")).alias("total"),
            F.min(F.struct(-F.zeroifnull("failing_rows"), "source_id")).alias("worst"),
        )
    )
    check_index = F.array_position(check_names, F.col("check_name")).cast("int")
    severity = F.element_at(F.lit([check.severity for check in checks]), check_index)
    status = F.when(F.col("sources_failed") > 0, F.upper(severity)).otherwise("PASS")
    status_window = Window.orderBy(status == "PASS", status, check_index)
    return totals.coalesce(1).select(
        F.row_number().over(status_window).cast("long").alias("position"),
        "check_name",
        severity.alias("severity"),
        status.alias("status"),
        "sources_failed",
        F.col("blocked").alias("sources_blocked"),
        F.col("total").alias("failing_rows"),
        F.col("worst.source_id").alias("worst_source_id"),
    )
