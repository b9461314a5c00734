"""General-purpose column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    get,
    inline,
    lit,
    transform,
    trim,
    when,
)

from kerbflow.functions import ColumnOrName

_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_number(text: ColumnOrName) -> Column:
    """Trim `text` and parse it as a finite decimal number, or return null if it is not one.

    A plain cast would also accept 'NaN', 'Infinity', '1f' and hexadecimal numbers.
    """
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(trimmed.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def nulls_last_key(*col_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last.

    Taking its `min` selects one whole row per group, with partial aggregation before the shuffle.
    Each column is available as a struct field under its original name.
    """
    fields = ", ".join(
        f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in col_names
    )
    return expr(f"struct({fields})")


def struct_field_paths(struct_col: str, *field_names: str) -> list[str]:
    """Return dotted paths for selecting the given struct fields as top-level columns."""
    return [f"{struct_col}.{name}" for name in field_names]


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return get(transform(array(value), func), 0)


def evaluate_once(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it only once per row.

    Predicate pushdown copies a projected expression into every filter that references it. Filters
    are never pushed below the generator that produces their column, so wrapping an expensive
    expression in one prevents recomputation.
    """
    return inline(array(struct_col))
