"""Default dates for the built-in queries."""

from datetime import UTC, date, datetime

MONTH_END_CUTOFFS = (
    datetime(2025, 6, 30, tzinfo=UTC),
    datetime(2025, 7, 31, tzinfo=UTC),
    datetime(2025, 8, 31, tzinfo=UTC),
    datetime(2025, 9, 30, tzinfo=UTC),
)
BASELINE_CUTOFF = MONTH_END_CUTOFFS[1]
CUTOFF = MONTH_END_CUTOFFS[-1]
REPORT_TIME = datetime(2025, 11, 4, tzinfo=UTC)
FIRST_DAILY_LOAD = date(2025, 10, 28)
REFRESH_CUTOFF = datetime(2025, 11, 14, tzinfo=UTC)
