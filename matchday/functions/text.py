"""Column expressions for cleaning and typing the text fields of match documents.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefixes that some sources put in front of a value.
MANAGER_LABEL = "Manager: "
FORMATION_LABEL = "Formation: "

# Open-ended end date of the current manager spell.
OPEN_END_DATE = "9999-12-31"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison key for names: lower case after dropping trailing spaces.

    Accents are kept, so ``Rene`` and ``René`` stay different while ``Reed``,
    ``REED`` and ``Reed `` are the same name.
    """
    return F.lower(F.rtrim(col_of(c)))


def drop_label(c: Column | str, label: str) -> Column:
    """Remove every occurrence of a label such as ``'Manager: '``."""
    return F.replace(col_of(c), F.lit(label), F.lit(""))


def manager_key(c: Column | str) -> Column:
    """Manager identity used for tenure changes: label removed, trimmed, upper case."""
    return F.upper(F.trim(drop_label(c, MANAGER_LABEL)))


def country_part(league: Column | str) -> Column:
    """Text before the first space of a league name (the whole name without a space)."""
    return F.substring_index(col_of(league), " ", 1)


def short_part(league: Column | str) -> Column:
    """Text after the first space, trimmed; NULL when the name has no space."""
    name = col_of(league)
    pos = F.instr(name, " ")
    return F.when(pos > 0, F.trim(F.substr(name, pos + 1)))


def finite_double(c: Column | str) -> Column:
    """Text as a double; NULL for text that is not a finite number."""
    d = col_of(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def score_value(c: Column | str) -> Column:
    return finite_double(c)


def possession_fraction(c: Column | str) -> Column:
    """``'63%'`` -> 0.63."""
    return finite_double(F.replace(col_of(c), F.lit("%"), F.lit(""))) / F.lit(100.0)


def attendance_value(c: Column | str) -> Column:
    """``'12,345'`` -> 12345; any other text -> NULL."""
    return F.replace(col_of(c), F.lit(","), F.lit("")).try_cast("int")


def played_on_date(c: Column | str) -> Column:
    """``'Sat 1 Feb 2025'`` -> 2025-02-01, reading characters 5 to 15 after the weekday."""
    return F.try_to_date(F.trim(F.substring(col_of(c), 5, 11)), "d MMM yyyy")


def digits_to_int(c: Column | str) -> Column:
    """Integer of an all-digit text; NULL for anything else (``'N/A'``, empty)."""
    t = col_of(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def join_list(a: Column) -> Column:
    """Comma-joined items of an array; NULL when the array is NULL or empty."""
    return F.when(F.size(a) > 0, F.array_join(a, ","))


def list_count(a: Column) -> Column:
    """Number of items; 0 when the array is NULL."""
    return F.coalesce(F.size(a), F.lit(0))


def half_up_percent(n: Column | str, d: Column | str) -> Column:
    """100 * n / d rounded half up to two places, computed exactly on integers.

    The rounded value in hundredths is floor((20000 n + d) / 2d); the remainder is
    taken off first so the division is exact. NULL when d is 0 or NULL.
    """
    n, d = col_of(n).cast("long"), col_of(d).cast("long")
    a, b = n * 20000 + d, d * 2
    hundredths = ((a - a % b) / b).cast("long")
    return F.when(d > 0, hundredths / F.lit(100.0))


def points(scored: Column, conceded: Column) -> Column:
    """League points of a match: 3 for a win, 1 for a draw, 0 otherwise or without a score."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)
