"""Column expressions. All are native Spark expressions, apart from the weighted name score."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def once(expr: Column) -> Column:
    """Add an optimisation barrier so an expensive expression is evaluated only where it is selected.

    The optimiser inlines an ordinary expression into each filter on it and pushes those predicates down, even
    below the aggregation that made it cheap. Wrapping it in a single-row generator prevents both.
    """
    return explode_outer(array(expr))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    This also keeps the expression out of the whole-stage codegen method, which the JVM will not JIT-compile if it
    grows too large.
    """
    return transform(array(value), func)[0]
