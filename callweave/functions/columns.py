"""Small general-purpose column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_prefix(*dfs: DataFrame) -> str:
    """Return a prefix for temporary columns that no column in ``dfs`` starts with."""
    prefix, names = "_", [name for df in dfs for name in df.columns]
    while any(name.startswith(prefix) for name in names):
        prefix += "_"
    return prefix


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count with 0, e.g. after an outer join."""
    return coalesce(count, lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def non_negative(metric: ColumnOrName) -> Column:
    """Replace a null or negative call count or duration with 0."""
    return greatest(metric, lit(0))


def explode_projections(names: Sequence[str], *projections: Sequence[str]) -> Column:
    """Explode each input row into one row per projection of SQL expressions, with the given column names.

    Equivalent to a union of the projections, but scans the input only once.
    """
    structs = (
        ", ".join(
            f"{expr} AS {name}" for name, expr in zip(names, projection, strict=True)
        )
        for projection in projections
    )
    return F.expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but prevent pushdown of filters on them.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Generator output is evaluated only once.
    """
    columns_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        inline(array(columns_struct)),
    )
