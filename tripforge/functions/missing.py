"""Missing-value rules of the trip measures.

A value is missing when it is NULL or, for a floating-point column, NaN.
Money and distance sums take each value to two decimals before adding, so that
totals are exact and do not depend on the order in which partitions combine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Col = Column | str

# Scale of the exact sums: cents.
SUM_SCALE = 2
# A value is summed in the first type that holds it: a compact decimal, which Spark
# adds as 64-bit integers, a wide one, or else a plain double.
_COMPACT, _WIDE = f"DECIMAL(8,{SUM_SCALE})", f"DECIMAL(28,{SUM_SCALE})"


def _c(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Col, floating: bool = True) -> Column:
    """True when the value is NULL, or NaN for a floating-point column."""
    col = _c(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def present(c: Col) -> Column:
    """The value with NaN turned into NULL."""
    col = _c(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def count_present(c: Col) -> Column:
    """Number of values that are neither NULL nor NaN."""
    return F.count(present(c))


def _present_sql(name: str) -> str:
    return f"nanvl(`{name}`, CAST(NULL AS DOUBLE))"


def exact_sum_sql(name: str) -> str:
    """SQL of the sum of a column's values taken to two decimals, as a DECIMAL
    and 0 when none is left.

    Values too large for a decimal (1e26 and beyond, infinity) are not in it:
    :func:`oversized_sum_sql` adds those. Written as one SQL expression so that
    building it costs one call into the JVM.
    """
    v = _present_sql(name)
    small = f"try_cast({v} AS {_COMPACT})"
    large = f"CASE WHEN {small} IS NULL THEN try_cast({v} AS {_WIDE}) END"
    total = f"DECIMAL(38,{SUM_SCALE})"
    return f"(coalesce(CAST(sum({small}) AS {total}), 0) + coalesce(CAST(sum({large}) AS {total}), 0))"


def oversized_sum_sql(name: str) -> str:
    """SQL of the plain sum of the values that no decimal holds, 0 when there is none."""
    v = _present_sql(name)
    # What fits the compact type fits the wide one, and most values need only that first, costly conversion.
    none = f"try_cast({v} AS {_COMPACT}) IS NULL AND try_cast({v} AS {_WIDE}) IS NULL"
    return f"coalesce(sum(CASE WHEN {none} THEN {v} END), 0D)"


def _total_sql(name: str) -> str:
    return f"(CAST({exact_sum_sql(name)} AS DOUBLE) + {oversized_sum_sql(name)})"


def _name(c: Col) -> str:
    if not isinstance(c, str):
        raise TypeError("exact sums take a column name")
    return c


def sum_skip_missing(c: Col, exact: bool = True) -> Column:
    """Sum skipping NULL and NaN; 0 when nothing is left.

    ``exact`` sums values taken to two decimals; otherwise plain doubles.
    """
    if exact:
        return F.expr(_total_sql(_name(c)))
    return F.coalesce(F.sum(present(c)), F.lit(0.0))


def mean_skip_missing(c: Col, exact: bool = True) -> Column:
    """Sum (as in :func:`sum_skip_missing`) over the number of present values.

    NULL when the group has no present value.
    """
    if exact:
        name = _name(c)
        n = f"count({_present_sql(name)})"
        return F.expr(f"CASE WHEN {n} > 0 THEN {_total_sql(name)} / {n} END")
    n = count_present(c)
    return F.when(n > 0, F.coalesce(F.sum(present(c)), F.lit(0.0)) / n)


def plain_mean(c: Col) -> Column:
    """Unweighted double mean of the present values; NULL when there are none."""
    return F.avg(present(c))
