"""Clock-of-day parsing, validation, repair and durations.

Clocks arrive as text in several shapes: ``HH:mm``, unpadded ``H:mm``,
``HH:mm:ss``, full date-times such as ``2024-03-05T23:58:41.000+0000``,
padded with spaces, or unreadable (``n/a``, ``25:00``, ``8h15`` ...). All
work is done on minutes since midnight with built-in expressions, so it stays
inside whole-stage code generation and never depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# A strictly formatted clock: two-digit hour 00-23, colon, two-digit minute.
STRICT_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"

# Plain clocks read after trimming: H:mm or HH:mm, or HH:mm:ss.
PLAIN_CLOCK = r"^(([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\z"

# A full date-time YYYY-MM-DDTHH:mm:ss[.fraction][Z or +HH:mm / +HHmm].
DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):[0-5][0-9]"
    r"(\.[0-9]+)?(Z|([+-])([01][0-9]|2[0-3]):?([0-5][0-9]))?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_minutes(c: Column | str) -> Column:
    """Minutes since midnight (UTC) of a delivered clock, or null.

    Surrounding spaces are ignored. Plain clocks give their own time of day;
    full date-times are shifted by their offset to UTC. Anything else, and
    null, gives null.
    """
    t = F.trim(_col(c))
    plain = F.substring_index(t, ":", 1).try_cast("int") * 60 + F.substring(t, F.instr(t, ":") + 1, F.lit(2)).try_cast("int")

    # Once the whole shape is known, the parts stand at fixed places.
    number = lambda start: F.substring(t, start, 2).try_cast("int")
    # An offset of +01:30 reads 130, which is 40 more than its minutes for each hour.
    zone = F.regexp_extract(F.replace(t, F.lit(":"), F.lit("")), r"[+-][0-9]{4}\z", 0).try_cast("int")
    offset = F.coalesce(zone - (zone / 100).cast("int") * 40, F.lit(0))
    stamped = F.pmod(number(12) * 60 + number(15) - offset, F.lit(MINUTES_PER_DAY))
    valid_day = F.substring(t, 1, 10).try_cast("date").isNotNull()
    return F.when(t.rlike(PLAIN_CLOCK), plain).when(t.rlike(DATE_TIME), F.when(valid_day, stamped)).cast("int")


def with_minutes(df: DataFrame, **clocks: str) -> DataFrame:
    """Add the :func:`clock_minutes` of columns under new names, each clock read once for every row.

    They are the output of a generator, since reading a clock is costly and
    would otherwise be repeated in each filter and expression that uses it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[clock_minutes(c).alias(name) for name, c in clocks.items()]))))


def format_minutes(minutes: Column | str) -> Column:
    """Render minutes since midnight as zero-padded ``HH:mm``; null stays null."""
    m = _col(minutes)

    def two_digits(n: Column) -> Column:
        text = n.cast("int").cast("string")
        return F.lpad(text, F.greatest(F.length(text), F.lit(2)), "0")

    return F.concat(two_digits(m / 60), F.lit(":"), two_digits(m % 60))


def normalize(c: Column | str, minutes: Column | None = None, keep_unparsed: bool = True) -> Column:
    """A clock as ``HH:mm`` where it parses.

    With ``keep_unparsed`` text that does not parse is kept unchanged, so an
    audit can still see it; otherwise it becomes null. ``minutes`` may pass an
    already computed :func:`clock_minutes` of the same column.
    """
    raw = _col(c)
    m = clock_minutes(raw) if minutes is None else minutes
    fallback = raw if keep_unparsed else F.lit(None).cast("string")
    return F.when(m.isNotNull(), format_minutes(m)).otherwise(fallback)


def is_valid(c: Column | str) -> Column:
    """True for exactly ``HH:mm`` (00:00-23:59) as stored, false for other text, null for null."""
    return _col(c).rlike(STRICT_CLOCK)


def is_unreadable(c: Column | str, minutes: Column | None = None) -> Column:
    """True when a clock is present but does not parse; never null."""
    raw = _col(c)
    m = clock_minutes(raw) if minutes is None else minutes
    return raw.isNotNull() & m.isNull()


def repair(c: Column | str, minutes: Column | None = None, fallback: str = "00:00") -> Column:
    """The clock as ``HH:mm``; present but unreadable text becomes ``fallback``; null stays null."""
    raw = _col(c)
    m = clock_minutes(raw) if minutes is None else minutes
    return F.when(m.isNotNull(), format_minutes(m)).when(raw.isNotNull(), F.lit(fallback))


def repaired_minutes(c: Column | str, minutes: Column | None = None, fallback_minutes: int = 0) -> Column:
    """Minutes of :func:`repair`'s result (``fallback_minutes`` for repaired text)."""
    raw = _col(c)
    m = clock_minutes(raw) if minutes is None else minutes
    return F.when(m.isNotNull(), m).when(raw.isNotNull(), F.lit(fallback_minutes))


def duration_minutes(departure_minutes: Column, arrival_minutes: Column) -> Column:
    """Arrival minus departure in minutes, modulo 24 hours (never negative)."""
    return F.pmod(arrival_minutes - departure_minutes, F.lit(MINUTES_PER_DAY))


def duration(departure_minutes: Column, arrival_minutes: Column) -> Column:
    """Travel time as ``HH:mm``, wrapping past midnight; null when a clock is null."""
    return format_minutes(duration_minutes(departure_minutes, arrival_minutes))


# Clock text shapes counted by the format census, checked in this order on
# the stored text: two-digit clock, one-digit-hour clock, clock with seconds,
# full date-time; anything else is 'other' and null is 'null'.
FORMAT_PATTERNS = [
    ("HH:mm", r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"),
    ("H:mm", r"^[0-9]:[0-5][0-9]\z"),
    ("HH:mm:ss", r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"),
    ("timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"),
]


def clock_format(c: Column | str) -> Column:
    """Classify stored clock text (untrimmed) by shape, for the format census."""
    raw = _col(c)
    expr = F.when(raw.isNull(), F.lit("null"))
    for label, pattern in FORMAT_PATTERNS:
        expr = expr.when(raw.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit("other"))
