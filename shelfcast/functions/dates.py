"""Day and week arithmetic, with offsets counted backwards from the forecast's anchor date."""

from datetime import date, datetime, time, timedelta


def date_literal(day: date) -> str:
    """Format a date as a SQL DATE literal."""
    return f"DATE '{day.isoformat()}'"


def time_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a SQL TIMESTAMP_NTZ literal, matching the type of `loaded_at`."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def run_day(anchor: date) -> date:
    """Return the run date for `anchor`; runs start at 00:00, after a day for late-arriving sales."""
    return anchor + timedelta(days=2)


def loaded_by(anchor: date) -> str:
    """Build a predicate matching rows loaded before the run for `anchor` starts."""
    return f"loaded_at < {time_literal(datetime.combine(run_day(anchor), time.min))}"


def days_before(anchor: date, day: str) -> str:
    """Count the days from `day` to `anchor`; negative if `day` is later."""
    return f"datediff({date_literal(anchor)}, {day})"


def whole_weeks(days: str) -> str:
    """Convert days to weeks, flooring so that -1 day is week -1; truncation would give week 0."""
    return f"CAST(floor(({days}) / 7) AS int)"
