"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str, days: int = 1) -> str:
    """Return the index of a timestamp's ``days``-day period since the Unix epoch; negative before 1970."""
    micros = f"unix_micros({timestamp})"
    period_micros = days * MICROS_PER_DAY
    return (
        f"CAST(({micros} - pmod({micros}, {period_micros})) DIV {period_micros} AS INT)"
    )


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date({period_number(timestamp)})"


def within(timestamp: str, start_micros: int, end_micros: int) -> str:
    """Build an inclusive range predicate that can be pushed down to Parquet row-group statistics."""
    return f"{timestamp} >= timestamp_micros({start_micros}) AND {timestamp} <= timestamp_micros({end_micros})"
