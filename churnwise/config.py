"""Job parameters.

Every constant of the retention job lives here, so a run for another cut-off
day, horizon or market list needs no code change.  The defaults reproduce the
original study: cut-off 2016-06-15, horizon one month later, +8 hour local
calendar.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def _add_month(day: dt.date, months: int) -> dt.date:
    """The same day some months later; the last of that month where it has no such day."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class RetentionConfig:
    # Cut-off day: a period must be running on it to enter the cohort.
    as_of: dt.date = dt.date(2016, 6, 15)
    # The days below follow the cut-off day where they are None; the properties
    # without "_day" and "_days" give the days in use.
    # A running period that ends (local date) before this day is a churn; one month after the cut-off.
    horizon_day: dt.date | None = None
    # First day of activity kept for daily counters and device links; the first of the month before.
    since_day: dt.date | None = None
    # Look-back windows, both ends included: the month and the week before the cut-off day.
    long_days: tuple[dt.date, dt.date] | None = None
    short_days: tuple[dt.date, dt.date] | None = None
    # Hours added to UTC times before taking the local calendar day.
    offset_hours: int = 8
    # Plans billed yearly; their subscribers are left out of the cohort.
    yearly_plans: tuple[str, ...] = ("19p", "12p", "22p", "24p", "25p")
    # Shows exclusive to the service.
    exclusive_shows: tuple[str, ...] = ("28665c", "29149c", "30854c", "31137c")
    # A show is a blockbuster when its all-time viewing rows exceed this.
    blockbuster_threshold: int = 5_000_000
    # A daily viewing row with at least this many distinct videos is binge watching.
    binge_videos: int = 3
    # The one stream quality counted as HD.
    hd_quality: str = "720p"
    # App ids of each platform.
    android_apps: tuple[str, ...] = ("100005a",)
    ios_apps: tuple[str, ...] = ("100004a",)
    web_apps: tuple[str, ...] = ("65535a", "100000a")
    tv_apps: tuple[str, ...] = ("100015a",)
    # Countries kept as their own level; every other value becomes 'others'.
    kept_countries: tuple[str, ...] = ("gb", "fr", "us", "it", "kr", "mx", "sg", "ca")
    # Upper edges of the right-closed age bands.
    age_edges: tuple[int, ...] = (10, 20, 30, 40, 50)
    # Payment provider of web billing; mobile billing is every other provider.
    web_provider: str = "stripe"
    # End used for a web event whose payload carries no end ('{}').
    open_end: str = "2016-11-12 09:07:18"
    # Longest end text of a payload that is still considered parsable.
    max_end_text: int = 20
    # Number of contiguous cross-validation folds.
    folds: int = 10
    # Optional user sample (regular expression on user_id); None means all users.
    sample_pattern: str | None = None
    # Day used to compute ages; None means as_of.
    today: dt.date | None = None

    @property
    def horizon(self) -> dt.date:
        return self.horizon_day or _add_month(self.as_of, 1)

    @property
    def since(self) -> dt.date:
        return self.since_day or _add_month(self.as_of.replace(day=1), -1)

    @property
    def long_window(self) -> tuple[dt.date, dt.date]:
        return self.long_days or (_add_month(self.as_of, -1), self.as_of)

    @property
    def short_window(self) -> tuple[dt.date, dt.date]:
        return self.short_days or (self.as_of - dt.timedelta(days=7), self.as_of)

    @property
    def age_day(self) -> dt.date:
        return self.today or self.as_of


DEFAULT = RetentionConfig()

# The id sample of the original study: ids ending in 1u, 2u or 3u.  The
# character class also holds a literal bar, as in the original pattern.
STUDY_SAMPLE_PATTERN = ".*[1|2|3]u"
