"""Feed layout settings and data quality thresholds, with their defaults."""

from dataclasses import dataclass

# A series with no observations for more than this many days has a reporting gap.
MAX_GAP_DAYS = 21

# Manifest origins that start with this prefix mark sample data.
SAMPLE_PREFIX = "fixture:"


@dataclass(frozen=True)
class FeedLayout:
    """Column layout of a wide feed. Any numeric column without a special role is a grade.

    Only rows whose ``kind_column`` equals ``kind`` are read. If the feed lacks that column, or
    ``kind`` is None, all rows are read.
    """

    date_column: str = "date"
    kind_column: str = "series_type"
    kind: str | None = "level"
    non_grade_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds that apply unless a source overrides them."""

    price_min_rm: float = 0.50
    price_max_rm: float = 15.00
    max_days_since_latest: int = 21
    max_weekly_move_rm: float = 1.50
    fail_on_error: bool = True


DEFAULT_LAYOUT = FeedLayout()
DEFAULT_LIMITS = QualityLimits()
