"""One clock per call: the instant a result is computed for and the local zone.

Every job takes a Clock instead of reading the wall clock, so a report cannot
straddle midnight and every result can be reproduced. "Today" and "this month"
are the local date and month of ``now`` in ``tz``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

DEFAULT_TZ = "Asia/Ho_Chi_Minh"


def _parse_instant(text: str) -> datetime:
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def parse_month(month: str) -> tuple[int, int]:
    """Split 'yyyy-MM' into (year, month), refusing anything that is not a real month."""
    if len(month) != 7 or month[4] != "-" or not (month[:4] + month[5:]).isdigit():
        raise ValueError(f"month must be written yyyy-MM, got {month!r}")
    year, mon = int(month[:4]), int(month[5:])
    if not 1 <= mon <= 12:
        raise ValueError(f"month out of range: {month!r}")
    return year, mon


def month_days(month: str) -> tuple[date, date]:
    """First day of ``month`` and first day of the next month (half-open range)."""
    year, mon = parse_month(month)
    start = date(year, mon, 1)
    end = date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def year_days(month: str) -> tuple[date, date]:
    year, _ = parse_month(month)
    return date(year, 1, 1), date(year + 1, 1, 1)


@dataclass(frozen=True)
class Clock:
    now: datetime
    tz: str = DEFAULT_TZ

    @classmethod
    def at(cls, instant: str, tz: str = DEFAULT_TZ) -> "Clock":
        """A clock pinned to an ISO-8601 instant such as '2026-08-21T18:30:00Z'."""
        return cls(_parse_instant(instant), tz)

    @classmethod
    def system(cls, tz: str = DEFAULT_TZ) -> "Clock":
        """The wall clock, truncated to whole seconds like stored instants."""
        return cls(datetime.now(timezone.utc).replace(microsecond=0), tz)

    @property
    def zone(self) -> ZoneInfo:
        return ZoneInfo(self.tz)

    @property
    def local_now(self) -> datetime:
        return self.now.astimezone(self.zone)

    @property
    def today(self) -> date:
        return self.local_now.date()

    @property
    def month(self) -> str:
        return self.today.strftime("%Y-%m")

    @property
    def now_utc_text(self) -> str:
        return self.now.strftime("%Y-%m-%dT%H:%M:%SZ")

    @property
    def local_text(self) -> str:
        return self.local_now.strftime("%Y-%m-%d %H:%M")

    def days_ahead(self, days: int) -> date:
        return self.today + timedelta(days=days)

    def local_midnight(self, day: date) -> datetime:
        """The UTC instant at which ``day`` begins in the clock's zone."""
        return datetime(day.year, day.month, day.day, tzinfo=self.zone).astimezone(timezone.utc)

    def month_instants(self, month: str) -> tuple[datetime, datetime]:
        """UTC instants bounding the local ``month``, half-open.

        Filtering instants by this range finds rows whose local time falls in
        the month, with no per-row zone conversion, so it reaches the scan.
        """
        start, end = month_days(month)
        return self.local_midnight(start), self.local_midnight(end)


# The clock the bundled jobs run under: the book's data ends shortly before it,
# and pinning it keeps their results reproducible. Pass Clock.system() for live use.
DEFAULT_CLOCK = Clock.at("2026-08-21T18:30:00Z", DEFAULT_TZ)
