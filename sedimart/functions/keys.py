"""Scalar column expressions shared by the layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of validity of an open dimension version: noon on 2099-01-01.
FAR_FUTURE_TEXT = "2099-01-01 12:00:00"


def far_future() -> Column:
    """The open-ended ``valid_to`` as a typed timestamp (never text)."""
    return F.expr(f"TIMESTAMP_NTZ '{FAR_FUTURE_TEXT}'")


def surrogate_key(id_col: Column | str, ts_col: Column | str) -> Column:
    """md5 hex of the id's decimal text followed by the time's text.

    The time renders as ``yyyy-MM-dd HH:mm:ss`` plus the fraction with trailing
    zeros dropped, which is how a timestamp without time zone casts to text, so
    no session time zone enters. ``concat`` keeps a null from either side, so
    a missing id or time gives a null key.
    """
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    ts_c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.md5(F.concat(id_c.cast("string"), ts_c.cast("timestamp_ntz").cast("string")))


def delivery_date(ts_col: Column | str) -> Column:
    """Calendar date of a timestamp without time zone; null stays null."""
    ts_c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return ts_c.cast("timestamp_ntz").cast("date")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one timestamp without time zone to another.

    Plain subtraction, in which every day has 24 hours: the session's time zone
    does not matter.
    """
    start_c = F.col(start) if isinstance(start, str) else start
    end_c = F.col(end) if isinstance(end, str) else end
    lag = end_c - start_c

    def part(unit: str, micros: int) -> Column:
        return (F.extract(F.lit(unit), lag).cast("decimal(20,6)") * micros).cast("long")

    return (part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000)
            + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000))


_RUN_ID_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})$"


def is_well_formed_run_id(col: Column | str) -> Column:
    """True for ``YYYY-MM-DD-HH-MM`` naming a real calendar minute.

    Only such ids sort in time order as text. Checked with integer parts, so
    no parser leniency or time zone is involved.
    """
    c = F.col(col) if isinstance(col, str) else col
    matches = c.rlike(_RUN_ID_PATTERN)
    part = [F.regexp_extract(c, _RUN_ID_PATTERN, i).try_cast("int") for i in range(1, 6)]
    year, month, day, hour, minute = part
    month_ok = month.between(1, 12)
    # Guarded inputs: make_date never sees an impossible month or year.
    safe_year = F.when(year.between(1, 9999), year).otherwise(F.lit(2000))
    safe_month = F.when(month_ok, month).otherwise(F.lit(1))
    days_in_month = F.dayofmonth(F.last_day(F.make_date(safe_year, safe_month, F.lit(1))))
    return F.when(
        matches & year.between(1, 9999) & month_ok & hour.between(0, 23) & minute.between(0, 59),
        day.between(F.lit(1), days_in_month),
    ).otherwise(F.lit(False))
