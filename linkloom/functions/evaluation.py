"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every pushed filter, which would repeat
    regex matching or parsing. Filters on a generator's output cannot be pushed below it.
    """
    return explode(array(value))
