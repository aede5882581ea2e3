"""Default dates and date ranges for the predefined queries."""

from datetime import date, datetime

from stallwise.operators.days import DaySelection, day_range

TARGET_DAY = date(2025, 8, 26)
REPORT_DAYS = tuple(day_range("2025-08-28", "2025-09-03"))
HISTORY_DAYS = tuple(day_range("2025-05-19", "2025-09-14"))
BACKTEST_DAYS = tuple(day_range("2025-08-16", "2025-09-07"))
BACKFILL_DAYS = tuple(day_range("2025-09-08", "2025-09-21"))
IMPORT_DAYS = DaySelection(start="2025-09-01", end="2025-09-20")
SHEET_PLAN_DAYS = tuple(day_range("2025-09-08", "2025-09-14"))
FEED_REPORT_DAYS = tuple(day_range("2025-09-14", "2025-09-20"))
INITIAL_PUBLISH_CUTOFF = datetime(2025, 9, 8)
