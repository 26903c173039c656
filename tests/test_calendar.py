"""Local calendars follow the zone's rules at each instant, daylight saving included."""

from datetime import datetime, timezone

import pytest

from quire.functions.clock import Clock, month_days, parse_month

UTC = timezone.utc


def test_month_bounds_follow_the_zone():
    clock = Clock.at("2026-03-15T12:00:00Z", "America/New_York")
    start, end = clock.month_instants("2026-03")
    assert start == datetime(2026, 3, 1, 5, 0, tzinfo=UTC)  # EST, UTC-5
    assert end == datetime(2026, 4, 1, 4, 0, tzinfo=UTC)  # EDT, UTC-4
    assert month_days("2026-12") == (datetime(2026, 12, 1).date(), datetime(2027, 1, 1).date())


@pytest.mark.parametrize("bad", ["2026-13", "2026-1", "26-01", "2026/01"])
def test_months_must_be_real(bad):
    with pytest.raises(ValueError):
        parse_month(bad)


def test_today_is_the_local_date():
    assert Clock.at("2026-08-21T16:59:59Z").today.isoformat() == "2026-08-21"
    assert Clock.at("2026-08-21T17:00:00Z").today.isoformat() == "2026-08-22"
