"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def floor_divide(value: str, divisor: int) -> str:
    """Divide and round toward negative infinity, so timestamps before 1970 fall in the correct bucket."""
    return f"((({value}) - pmod({value}, {divisor})) DIV {divisor})"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_millis({floor_divide(f'unix_millis({timestamp})', HOUR_MS)} * {HOUR_MS})"


def utc_day(timestamp: str) -> str:
    return (
        f"date_from_unix_date(int({floor_divide(f'unix_millis({timestamp})', DAY_MS)}))"
    )
