"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker of a missing value in the dump files.
MISSING_TOKEN = "\\N"

# An integer field: optional sign, then digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_BOM_AT_START = r"\A\x{FEFF}"
_CR_AT_END = r"\r\z"

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: str | Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(col_of(line), _CR_AT_END, "")


def lower_each(text: str | Column) -> Column:
    """The lower-case mapping of every character by itself.

    ``lower`` writes a Greek capital sigma at the end of a word differently, so those are
    mapped first. No other letter's mapping depends on its neighbours.
    """
    return F.lower(F.replace(col_of(text), F.lit("\u03a3"), F.lit("\u03c3")))


def strip_line_ends(line: str | Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(col_of(line), _BOM_AT_START, ""), _CR_AT_END, "")


def missing_as_null(field: str | Column) -> Column:
    """The dump's ``\\N`` token and the empty field both mean NULL."""
    f = col_of(field)
    return F.when(f.isNull() | (f == F.lit(MISSING_TOKEN)) | (f == F.lit("")), F.lit(None)).otherwise(f)


def strict_int(field: str | Column) -> Column:
    """Parse a 32-bit integer; anything but an optional sign plus digits is NULL."""
    f = col_of(field)
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast("int"))


def is_bad_int(field: str | Column) -> Column:
    """A present field (not empty, not ``\\N``) that is not a 32-bit integer."""
    f = col_of(field)
    present = f.isNotNull() & (f != F.lit("")) & (f != F.lit(MISSING_TOKEN))
    return present & strict_int(f).isNull()


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def genre_names(genres: str | Column) -> Column:
    """The distinct genre names of a comma-separated list, taken exactly."""
    return F.array_distinct(F.split(col_of(genres), ",", -1))


def is_valid_vote(ts: str = "ts", tconst: str = "tconst", rating: str = "rating") -> Column:
    """A vote counts when it has a time, a title key and a rating from 1 to 10."""
    return (
        F.col(ts).isNotNull()
        & F.col(tconst).isNotNull()
        & F.col(rating).isNotNull()
        & F.col(rating).between(1, 10)
    )


def is_original(flag: str = "isOriginalTitle") -> Column:
    return F.col(flag) == 1


def is_regional(flag: str = "isOriginalTitle") -> Column:
    """A known flag other than 1; a NULL flag is neither original nor regional."""
    return F.col(flag).isNotNull() & (F.col(flag) != 1)


def differs_exactly(a: str, b: str) -> Column:
    """Both known and different as text (case, spaces and Unicode form count)."""
    return F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
