"""Look-back periods of the price reports.

Every period has an inclusive lower bound and no upper bound. Cutoffs are
computed on the Spark driver from ``as_of`` and enter plans as date literals, so
Catalyst folds them and pushes them into scans.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the target month's length."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


@dataclass(frozen=True)
class Period:
    code: str          # typed-report code
    label: str         # dashboard label of the close series
    column: str        # column of the price-change report
    cutoff: dt.date    # first day inside the period


# Dashboard labels of the close-series periods, as the reporting tool shows them.
LABEL_5D = "5 Dias"
LABEL_1M = "1 Mês"
LABEL_6M = "6 Mêses"
LABEL_YTD = "YTD"
LABEL_1Y = "1 Ano"
LABEL_5Y = "5 Anos"


def calendar_periods(as_of: dt.date) -> list[Period]:
    """The five calendar periods, oldest cutoff last."""
    return [
        Period("1m", LABEL_1M, "change_1m", add_months(as_of, -1)),
        Period("6m", LABEL_6M, "change_6m", add_months(as_of, -6)),
        Period("ytd", LABEL_YTD, "change_ytd", dt.date(as_of.year, 1, 1)),
        Period("1y", LABEL_1Y, "change_1y", add_months(as_of, -12)),
        Period("5y", LABEL_5Y, "change_5y", add_months(as_of, -60)),
    ]


def earliest_cutoff(as_of: dt.date) -> dt.date:
    return min(p.cutoff for p in calendar_periods(as_of))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
