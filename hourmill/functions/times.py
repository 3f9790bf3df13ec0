"""UTC hour and date helpers for Python values and column expressions."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A timestamp in ISO-8601 extended format, with seconds and an optional fraction and offset.
_ISO_EXTENDED = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?\z"
# Also matches less common forms: basic format, omitted seconds, a comma as decimal separator.
_ISO_ANY = (
    r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


@dataclass(frozen=True)
class DayRange:
    """A range of whole UTC days from ``start`` (inclusive) to ``end`` (exclusive).

    Datetime bounds are rejected because a partial-day count would overwrite the full-day count.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if isinstance(self.start, datetime) or isinstance(self.end, datetime):
            raise TypeError("a range of days is bounded by dates, not times")
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def days(self) -> list[date]:
        """All dates in the range, in ascending order."""
        return [self.start + n * DAY for n in range((self.end - self.start).days)]

    @property
    def start_time(self) -> datetime:
        """The inclusive lower bound as a UTC timestamp."""
        return datetime.combine(self.start, time(), UTC)

    @property
    def end_time(self) -> datetime:
        """The exclusive upper bound as a UTC timestamp."""
        return datetime.combine(self.end, time(), UTC)

    def holds_time(self, column: str) -> Column:
        """Check whether a timestamp column falls within the range."""
        return (F.col(column) >= self.start_time) & (F.col(column) < self.end_time)

    def holds_day(self, column: str) -> Column:
        """Check whether a date column falls within the range."""
        return (F.col(column) >= self.start) & (F.col(column) < self.end)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC, treating a naive datetime as UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def utc_hour(moment: datetime) -> datetime:
    """Check that ``moment`` is a whole hour and return it in UTC."""
    hour = as_utc(moment)
    if hour.minute or hour.second or hour.microsecond:
        raise ValueError(f"{moment} is not a whole UTC hour")
    return hour


def is_in_days(column: str, days: Iterable[date | str]) -> Column:
    """Check whether a date column matches one of ``days``, given as dates or ISO strings."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted({str(day) for day in days}))
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def is_in_archive_hours(hours: Iterable[datetime]) -> Column:
    """Match rows from the given archive ``hours``, with partition pruning on ``archive_date``."""
    hours = [utc_hour(hour) for hour in hours]
    if not hours:
        return F.lit(False)
    literals = ", ".join(f"TIMESTAMP '{hour.isoformat()}'" for hour in hours)
    partition_filter = is_in_days("archive_date", (hour.date() for hour in hours))
    return partition_filter & F.expr(f"archive_hour IN ({literals})")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; invalid input returns null.

    Spark's cast alone is too lenient: it accepts a bare year, or a time without a date.
    """
    reformatted = F.regexp_replace(text, _ISO_ANY, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    with_seconds = F.replace(reformatted, F.lit(":."), F.lit(":00."))
    normalized = F.when(text.rlike(_ISO_EXTENDED), text).when(
        text.rlike(_ISO_ANY), with_seconds
    )
    return normalized.try_cast("timestamp")


def time_slot(moment: Column | str, duration: timedelta) -> Column:
    """Bucket ``moment`` into slots of ``duration`` and return the slot index since the epoch."""
    micros = F.unix_micros(moment)
    slot_micros = F.lit(duration // timedelta(microseconds=1))
    return F.call_function("div", micros - F.pmod(micros, slot_micros), slot_micros)


def explode_period_starts(date_col: str, periods: Iterable[str]) -> Column:
    """Explode a date into one ``(period, period_start)`` row per requested period.

    Periods can be 'day', 'week' or 'month'. Weeks start on Monday.
    """
    starts = {
        name: F.col(date_col) if name == "day" else F.trunc(date_col, name)
        for name in periods
    }
    rows = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    return F.inline(F.array(*rows))
