"""UTC dates and periods derived from a record's ``timpestamp``, regardless of the session time zone.

The column is numeric. Upstream sources also send 0, -1 or milliseconds, so only plausible epoch seconds
are treated as valid. Records with any other value are considered undated.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    when,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 31_557_600

FIRST_YEAR = 1970
END_YEAR = 2100
#: Number of calendar months in the valid timestamp range.
CALENDAR_MONTHS = (END_YEAR - FIRST_YEAR) * 12
#: Sentinel year for undated records.
UNDATED_YEAR = 0


def has_valid_timestamp() -> Column:
    """Check whether the record's timestamp is positive and before the year 2100."""
    return col("timpestamp").between(1, _year_start_timestamp(END_YEAR) - 1)


def record_date() -> Column:
    """Return the record's UTC date, or null if it is undated."""
    return when(
        has_valid_timestamp(),
        date_from_unix_date((col("timpestamp") / SECONDS_PER_DAY).cast("int")),
    )


def pay_year() -> Column:
    """Return the record's UTC year, or ``UNDATED_YEAR`` if it is undated."""
    return coalesce(F.year(record_date()), lit(UNDATED_YEAR))


def in_pay_year(year: int) -> Column:
    """Check whether :func:`pay_year` equals ``year``, using predicates that can be pushed down to skip row groups."""
    if year == UNDATED_YEAR:
        return ~has_valid_timestamp()
    return has_valid_timestamp() & col("timpestamp").between(
        _year_start_timestamp(year), _year_start_timestamp(year + 1) - 1
    )


def month_number() -> Column:
    """Return the record's UTC month index (0 for January 1970), or null if it is undated."""
    return (F.year(record_date()) - FIRST_YEAR) * 12 + F.month(record_date()) - 1


def month_start_date(month: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return add_months(date_from_unix_date(lit(0)), month)


def _year_start_timestamp(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp())
