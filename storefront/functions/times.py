"""Event-time parsing and UTC calendar helpers.

Landing files carry event times as text with no zone; the text is UTC.  A
``Z`` is appended before parsing so the result is the same instant whatever the
session time zone is, and the strict datetime parser turns impossible dates,
padding and any other layout into NULL instead of failing the job.

Calendar days and hours are computed from epoch seconds, so they are UTC days
and hours independent of ``spark.sql.session.timeZone`` as well.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted in landing files: the space form, and for clicks also the ISO 'T' form.
SPACE_LAYOUT = "yyyy-MM-dd HH:mm:ssX"
T_LAYOUT = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text, allow_t_form: bool = False) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text (optionally also ``yyyy-MM-ddTHH:mm:ss``) as a UTC instant.

    Anything else, including surrounding spaces and impossible calendar dates,
    gives NULL.
    """
    zoned = F.concat(_col(text), F.lit("Z"))
    parsed = F.try_to_timestamp(zoned, F.lit(SPACE_LAYOUT))
    if allow_t_form:
        parsed = F.coalesce(parsed, F.try_to_timestamp(zoned, F.lit(T_LAYOUT)))
    return parsed


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0..23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def utc_midnight(day) -> Column:
    """00:00:00 UTC of a date, as an instant."""
    d = _col(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def delay_hours(later, earlier) -> Column:
    """``later - earlier`` in hours, as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def utc_text(ts) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC, the landing files' layout.

    Built from epoch seconds and the UTC date, so it does not depend on the
    session time zone.
    """
    secs = F.unix_seconds(_col(ts))
    of_day = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(ts).cast("string"),
        F.floor(of_day / 3600).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
