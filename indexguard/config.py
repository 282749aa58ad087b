"""Run clock, thresholds and id lists used by the checks.

Every constant here is a default; the check functions take them as parameters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunClock:
    """The date a daily run is for (``as_of``) and the moment it runs (``now``).

    Checks never read the system clock, so a past date can be replayed exactly.
    """

    as_of: dt.date
    now: dt.datetime

    @classmethod
    def at(cls, as_of: dt.date, hhmm: str = "16:30") -> RunClock:
        hour, minute = (int(p) for p in hhmm.split(":"))
        return cls(as_of, dt.datetime.combine(as_of, dt.time(hour, minute)))


# Run date of the bundled sample data; production callers pass their own clock.
SAMPLE_AS_OF = dt.date(2026, 8, 12)
SAMPLE_CLOCK = RunClock.at(SAMPLE_AS_OF)

# Import-run health thresholds.
RUN_LOOKBACK_DAYS = 2  # the recent window starts at midnight two days before the run date
BASELINE_HISTORY_DAYS = 365
VOLUME_Z_THRESHOLD = 2.0
MAX_RUN_MINUTES = 10
MAX_GAP_MINUTES = 20

# Index calendar whose holidays define business days.
INDEX_CALENDAR_ID = 134
NOTICE_LEAD_DAYS = 3

# Snapshot types of a daily index universe.
SNAPSHOT_TYPES = ("Open", "Rebalance", "Fixing")
MAIN_CLIENT_ID = 3

# Real-time price configuration: exchanges priced through provider 38, all others through 6.
REALTIME_PROVIDER_38_EXCHANGES = (8, 64, 70, 72, 79, 83, 88, 90, 95, 105)
REALTIME_PROVIDERS = (6, 38)
# Listing currencies that are written as the real-time currency override.
REALTIME_OVERRIDE_CURRENCIES = ("CNH", "GBP", "KWD", "ILS", "ZAR")
# Minor (sub-unit) currencies that need a currency override; each has an exchange-rate constant.
MINOR_CURRENCIES = ("CNY", "GBX", "ILA", "KWF", "ZAC")

# Fixing-identifier scope.
FIXING_SINCE = dt.date(2026, 7, 1)
FIXING_CLIENTS = (9, 12, 20, 31, 32)
FIXING_EXCLUDED_VARIATIONS = (1441, 2039, 2152)
FIXING_EXCLUDED_EXCHANGES = (174, 180)

# Provider query ids.
BLOOMBERG_PROVIDER = 22
RIC_SYMBOL_PROVIDER = 56
NAME_PROVIDER = 1
MS_NAME_PROVIDER = 42
SECTOR_PROVIDER = 1

# Corporate actions.
CA_MAIN_PROVIDER = 7
CA_CONFIRMED_STATUS = 2
DIVIDEND_ACTION_NAMES = ("Cash Dividend", "Stock Dividend", "Special Dividend")
# Case-sensitive substrings that make a feed row notice-worthy.
NOTICE_TYPE_WORDS = ("merger", "takeover", "demerger")
NOTICE_CATEGORY_WORDS = ("delist",)
FEED_MIN_KB = 100
FEED_KB_PER_BYTE = 0.000977

# Sector reconciliation.
SECTOR_LOOKBACK_DAYS = 4
