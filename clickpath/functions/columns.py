"""Scalar column expressions.

Everything here returns a :class:`pyspark.sql.Column` made of built-in
functions, so it runs inside whole-stage code generation with no Python in
the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(col_(ts))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return (micros(end) - micros(start)).cast("double") / MICROS_PER_SECOND


def path_segment(name, index: int = 2) -> Column:
    """The zero-based ``index``-th piece of ``name`` split on ``/``; NULL when absent.

    Empty pieces count, so ``'/a/'`` gives ``''`` for index 2.
    """
    return F.get(F.split(col_(name), "/", -1), index)


def format_time(ts) -> Column:
    """Timestamp to ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC for jobs), fraction dropped."""
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm:ss")


def percent_or_special(numerator, denominator, zero_over_zero: float) -> Column:
    """``numerator / denominator * 100`` with explicit results for a zero denominator.

    ``x / 0`` is +Infinity for positive ``x`` and ``zero_over_zero`` when ``x``
    is 0.  A negative numerator over zero gives -Infinity.
    """
    n = col_(numerator).cast("double")
    d = col_(denominator).cast("double")
    return (
        F.when(d != 0, n / d * 100.0)
        .when(n == 0, F.lit(zero_over_zero))
        .when(n > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def round_one_decimal(x) -> Column:
    """Round to one decimal the way ``numpy.round(x, 1)`` does: ``rint(x * 10) / 10``.

    Halves go to the even neighbour of the binary value (6.25 gives 6.2);
    NaN and infinities pass through.
    """
    return F.rint(col_(x) * 10.0) / 10.0


def step_display_name(step_label, prefix: str) -> Column:
    """Funnel label to display name: drop ``prefix``, ``_`` to space, capitalise words."""
    return F.initcap(F.replace(F.replace(col_(step_label), F.lit(prefix), F.lit("")), F.lit("_"), F.lit(" ")))


def trim_white_space(s) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col_(s), r"(?U)^\s+|\s+$", "")


def normalised_path(name) -> Column:
    """Path for counting: cut at the first ``?``, trim, lower-case, drop one trailing ``/`` unless the path is ``/``."""
    cut = F.lower(trim_white_space(F.substring_index(col_(name), "?", 1)))
    return F.regexp_replace(cut, r"(?s)(.)/$", "$1")


def normalised_email(email) -> Column:
    """Email for matching: surrounding white space trimmed, then lower-cased."""
    return F.lower(trim_white_space(email))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in the session zone (UTC for jobs)."""
    return F.to_date(col_(ts))


def monday_week(ts) -> Column:
    """Date of the Monday that starts the week of ``ts``."""
    return F.date_trunc("week", col_(ts)).cast("date")


def stable_salt(buckets: int, *cols) -> Column:
    """A deterministic spread value in ``[0, buckets)`` from row content.

    Deterministic, unlike ``rand()``, so a recomputed task after an
    executor loss sends every row to the same place again.
    """
    return F.pmod(F.xxhash64(*[col_(c) for c in cols]), F.lit(buckets))
