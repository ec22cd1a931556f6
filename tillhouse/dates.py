"""Default business dates for jobs.

Only audit timestamps depend on the wall clock, so runs are reproducible. A scheduler passes its own dates.
"""

from datetime import date, datetime, timezone

PERIOD_CLOSE_DATE = date(
    2025, 3, 31
)  # last complete day in the initial warehouse; the as-of date of reports
STOCK_CHECKPOINT = datetime(
    2025, 3, 31, 22
)  # high-water mark of the stock counts in the initial warehouse
FEED_RUN_DATE = date(2026, 1, 1)  # run date for loading the record feeds
LANDED_RUN_DATE = date(2026, 1, 8)  # run date for loading the landed files
HOLDOUT_START = date(
    2025, 1, 1
)  # customer models are trained on earlier sales and evaluated on later ones
FORECAST_START = date(
    2025, 3, 4
)  # the demand forecast is backtested on the last four weeks of sales history


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
