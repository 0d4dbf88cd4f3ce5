"""Reading the relative and absolute dates that job boards print."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000

_SAME_DAY_PATTERN = "today|just posted"
_DAYS_AGO_PATTERN = r"(?<![0-9])([0-9]++) *\+? *day"

# The calendar dates that are understood: the shape of the lower-cased text and its date pattern.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PART_PATTERN = "[0-9]{1,2}"
CALENDAR_FORMATS = (
    (f"{_YEAR_PATTERN}-{_DATE_PART_PATTERN}-{_DATE_PART_PATTERN}", "yyyy-M-d"),
    (
        f"{_YEAR_PATTERN}-{_DATE_PART_PATTERN}-{_DATE_PART_PATTERN} {_DATE_PART_PATTERN}:[0-9][0-9]:[0-9][0-9]",
        "yyyy-M-d H:mm:ss",
    ),
    (f"{_DATE_PART_PATTERN}/{_DATE_PART_PATTERN}/{_YEAR_PATTERN}", "M/d/yyyy"),
    (f"[a-z]{{3}} {_DATE_PART_PATTERN}, {_YEAR_PATTERN}", "MMM d, yyyy"),
    (f"[a-z]{{4,9}} {_DATE_PART_PATTERN}, {_YEAR_PATTERN}", "MMMM d, yyyy"),
    (f"{_DATE_PART_PATTERN}-[a-z]{{3}}-{_YEAR_PATTERN}", "d-MMM-yyyy"),
)


def _parse_calendar_date(text: Column) -> Column:
    """Parse with the one pattern whose shape fits, since each failed parse costs an exception."""
    return F.coalesce(
        *(
            F.when(text.rlike(f"^{shape}$"), F.try_to_date(text, pattern))
            for shape, pattern in CALENDAR_FORMATS
        )
    )


def posted_date(date_text: Column | str, seen_on: Column) -> Column:
    """The date that a cleaned date text means on the day it was seen, or null.

    "Today" and "just posted" mean that day, "30+ days ago" counts back exactly 30 days, and any
    other text has to be a calendar date. Counting back to before year 1 gives null.
    """
    text = F.lower(date_text)
    days = F.regexp_extract(text, _DAYS_AGO_PATTERN, 1).try_cast("int")
    within_calendar = days <= F.datediff(seen_on, F.lit("0001-01-01").cast("date"))
    return (
        F.when(text.rlike(_SAME_DAY_PATTERN), seen_on)
        .when(
            text.rlike(_DAYS_AGO_PATTERN),
            F.when(within_calendar, F.date_sub(seen_on, days)),
        )
        .otherwise(_parse_calendar_date(text))
    )


def date_rule(date_text: Column | str) -> Column:
    """Which rule of :func:`posted_date` applies: blank, today, days, calendar or unparsed."""
    text = F.lower(date_text)
    return (
        F.when(text == "", "blank")
        .when(text.rlike(_SAME_DAY_PATTERN), "today")
        .when(text.rlike(_DAYS_AGO_PATTERN), "days")
        .when(_parse_calendar_date(text).isNotNull(), "calendar")
        .otherwise("unparsed")
    )


def to_utc_date(instant: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def gap_exceeds_hours(earlier: Column | str, later: Column | str, hours: int) -> Column:
    """Whether ``later`` is strictly more than ``hours`` after ``earlier``, to the microsecond."""
    return F.unix_micros(later) - F.unix_micros(earlier) > hours * _MICROS_PER_HOUR
