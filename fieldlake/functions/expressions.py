"""General-purpose helpers for composing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote an arbitrary string as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for unpacking into ``select``, ``agg`` or ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside lambdas or ``when`` branches, so without
    this a document would be parsed again on every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def apply_sql(value: ColumnOrName, sql_lambda: str) -> Column:
    """Like ``let``, with the body written as a SQL lambda such as ``"x -> x + x"``."""
    return F.call_function("transform", F.array(value), F.expr(sql_lambda))[0]


def lookup_value(mapping: Mapping[str, str | None], key: ColumnOrName) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        as_column(key)
    ]


def first_true_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def collect_in_order(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Collect a group's values into an array sorted by ``order``. Group size must be bounded."""
    return F.sort_array(
        F.collect_list(F.struct(*alias_columns(order=order, value=value)))
    )["value"]
