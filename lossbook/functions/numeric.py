"""Numeric helpers shared by the formulas and reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = int | float | Decimal

# A CASE WHEN chain is fastest up to this many cut points; above that, use binary search. Longer chains for several
# features at once make the generated code too large for the JVM to compile.
_MAX_CHAINED_CUT_POINTS = 12


def clamp(value: Column, lower: Column | Number, upper: Column | Number) -> Column:
    """Clamp a value to ``[lower, upper]``. Null becomes ``lower``, so callers must handle nulls first."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def step_function(
    col_name: str, cut_points: Sequence[Number], values: Sequence[Number | None]
) -> Column:
    """Return ``values[i]`` as a double, where ``i`` counts the ascending cut points at or below the column value.

    Nulls are preserved. Numbers are compared as doubles, which is exact up to 15 digits and twice as fast
    as decimals. The expression is built as a single SQL string, since each Column operation is a JVM call.
    """
    if len(cut_points) > _MAX_CHAINED_CUT_POINTS:
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(cut_points).bit_length()))
        )
        predicate = f"try_element_at({_array_sql(cut_points)}, _below + _stride) <= double(`{col_name}`)"
        bin_index = f"aggregate(array({strides}), 0, (_below, _stride) -> IF({predicate}, _below + _stride, _below))"
        return F.expr(
            f"IF(`{col_name}` IS NOT NULL, {_array_sql(values)}[{bin_index}], NULL)"
        )
    conditions = [
        f"double(`{col_name}`) < {_double_sql(cut)}" for cut in cut_points
    ] + [f"`{col_name}` IS NOT NULL"]
    results = map(_double_sql, values)
    when_clauses = (
        f"WHEN {condition} THEN {result}"
        for condition, result in zip(conditions, results, strict=True)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _array_sql(values: Sequence[Number | None]) -> str:
    """Build SQL for a constant array. A single string literal takes one plan node regardless of array length."""
    values_csv = ",".join(
        "" if value is None else repr(float(value)) for value in values
    )
    return f"try_cast(split('{values_csv}', ',') AS array<double>)"


def _double_sql(value: Number | None) -> str:
    return "double(NULL)" if value is None else f"{float(value)!r}D"
