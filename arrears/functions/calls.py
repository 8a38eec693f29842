"""Column expressions for call-report workbooks: file names, header
normalisation, cell lookup by header and text validation. All are built-in
Spark expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-string patterns of the typed call-report values; \z, unlike $, allows no line break behind them.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def basename(path: Column) -> Column:
    """Last component of an object path."""
    return F.substring_index(path, "/", -1)


def csv_filename(path: Column) -> Column:
    """Basename with its last extension replaced by ``.csv``: ``x/b.v2.xlsx`` gives ``b.v2.csv``."""
    return F.concat(F.regexp_replace(basename(path), r"\.[^.]*$", ""), F.lit(".csv"))


def _earlier_copies(cells: Column, h: Column, i: Column) -> Column:
    return F.size(F.filter(F.slice(cells, F.lit(1), i), lambda x: x == h))


def normalized_headers(cells: Column) -> Column:
    """Header texts as they are matched: the second exact occurrence
    of a text gets ``.1`` appended (the third ``.2``), then all are upper-cased,
    untrimmed. ``USERID`` twice gives ``USERID, USERID.1``; ``USERID`` and
    ``userid`` give two ``USERID`` and no ``USERID.1``."""
    return F.transform(
        cells,
        lambda h, i: F.upper(
            F.when(_earlier_copies(cells, h, i) > 0,
                   F.concat(h, F.lit("."), _earlier_copies(cells, h, i).cast("string")))
            .otherwise(h)
        ),
    )


def cell_under(cells: Column, headers: Column, header: str) -> Column:
    """The cell of a data row under ``header`` (by position), NULL when the
    header is absent or the row is shorter; an empty string counts as NULL."""
    value = F.get(cells, F.array_position(headers, F.lit(header)) - 1)
    return F.nullif(value, F.lit(""))


def cells_at(cells: Column, places: Column) -> Column:
    """The cells of a data row at the given places, counted from 1. NULL where the
    place is 0 or NULL or the row is shorter; an empty string counts as NULL."""
    return F.transform(places, lambda place: F.nullif(F.get(cells, place - 1), F.lit("")))


def is_valid_date_text(text: Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar date."""
    return text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def is_valid_time_text(text: Column) -> Column:
    """``HH:MM:SS`` with an optional fraction of up to six digits."""
    return text.rlike(TIME_PATTERN)


# Daily campaign hours: H:MM or HH:MM, optional :SS, hour 0-23.
DAILY_TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?\z"


def daily_time_seconds(text: Column) -> Column:
    """Seconds after midnight named by a daily time text, NULL when malformed
    (for example ``24:30:00`` or ``8.30``)."""
    hour = F.regexp_extract(text, DAILY_TIME_PATTERN, 1)
    minute = F.regexp_extract(text, DAILY_TIME_PATTERN, 2)
    second = F.regexp_extract(text, DAILY_TIME_PATTERN, 4)
    value = (hour.cast("int") * 3600 + minute.cast("int") * 60
             + F.when(second == "", F.lit(0)).otherwise(second.cast("int")))
    return F.when(text.rlike(DAILY_TIME_PATTERN) & (hour.cast("int") <= 23), value)


def ntz(value) -> Column:
    """A wall-clock timestamp literal without time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")
