"""Time expressions: epoch values, local wall-clock strings and mixed formats.

Local wall-clock strings are read with strict patterns and converted to UTC with a
fixed offset; nothing ever falls back to the current time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LOCAL_ZONE = "+08:00"
LOCAL_PATTERN = "yyyy-MM-dd HH:mm:ss"
_LOCAL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Milliseconds of the first and last moment of the years 1 to 9999, the range of a timestamp.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds (UTC) to a timestamp; null outside the years 1 to 9999."""
    return F.when(col_of(c).between(FIRST_MS, LAST_MS), F.timestamp_millis(col_of(c)))


def ts_to_epoch_ms(c) -> Column:
    return F.unix_millis(col_of(c))


def local_to_utc(c, zone: str = LOCAL_ZONE, pattern: str = LOCAL_PATTERN) -> Column:
    """Wall-clock text of exactly `pattern` at `zone` to a UTC timestamp; anything else is null."""
    c = col_of(c)
    parsed = F.to_utc_timestamp(F.try_to_timestamp(c, F.lit(pattern)), zone)
    if pattern == LOCAL_PATTERN:
        return F.when(c.rlike(_LOCAL_SHAPE), parsed)
    return parsed


def utc_to_local_text(c, zone: str = LOCAL_ZONE, pattern: str = LOCAL_PATTERN) -> Column:
    """A UTC timestamp printed as wall-clock text at `zone` (calendar year `yyyy`)."""
    return F.date_format(F.from_utc_timestamp(col_of(c), zone), pattern)


def local_date(c, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date at `zone` of a UTC timestamp."""
    return F.to_date(F.from_utc_timestamp(col_of(c), zone))


def normalize_event_time(c, zone: str = LOCAL_ZONE) -> Column:
    """Mixed-format time text to a UTC timestamp, first matching form wins, else null.

    Forms: `yyyy-MM-dd HH:mm:ss`; ISO with `T`; `yyyyMMdd HH:mm:ss:SSS`; `yyyyMMddHH:mm:ss`;
    `yyyy-MM-dd` or `yyyyMMdd` (midnight); then all digits, epoch seconds up to ten
    digits and epoch milliseconds beyond (eight digits that are no date fall through to
    epoch seconds). Forms without a zone are wall-clock time at `zone`.
    """
    t = F.trim(col_of(c))

    def local(shape: str, pattern: str) -> Column:
        return F.when(t.rlike(shape), F.to_utc_timestamp(F.try_to_timestamp(t, F.lit(pattern)), zone))

    digits = t.rlike(r"^\d+$")
    n = F.length(t)
    as_long = F.expr("try_cast(trim({}) as bigint)".format(_sql_of(c)))
    epoch = F.when(digits & (n <= 10), F.timestamp_seconds(as_long)).when(
        digits, epoch_ms_to_ts(as_long))
    return F.coalesce(
        local(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
        local(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
        local(r"^\d{8} \d{2}:\d{2}:\d{2}:\d{3}$", "yyyyMMdd HH:mm:ss:SSS"),
        local(r"^\d{10}:\d{2}:\d{2}$", "yyyyMMddHH:mm:ss"),
        local(r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
        local(r"^\d{8}$", "yyyyMMdd"),
        epoch,
    )


def _sql_of(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("normalize_event_time takes a column name")
