"""Default reporting periods for built-in queries that are called without dates.

The CLI never uses these defaults: it uses the current time or requires an explicit date range.
"""

from datetime import date, datetime

from tillstar.functions.dates import DateRange

HISTORY = DateRange(date(2024, 1, 1), date(2025, 12, 31))
LAST_QUARTER = DateRange(date(2025, 10, 1), HISTORY.last)
LAST_FOUR_WEEKS = DateRange(date(2025, 12, 4), HISTORY.last)
PLANNING_WEEK = DateRange(date(2026, 1, 1), date(2026, 1, 7))

RUN_AT = datetime(2025, 12, 7, 6)
RUN_DATE = RUN_AT.date()
CHECK_DATE = date(2025, 12, 6)

LAST_MERGE = datetime(2025, 12, 1)
