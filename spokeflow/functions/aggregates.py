"""Aggregate functions with well-defined results for empty and constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, try_divide, when


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def is_non_constant(column: Column | str) -> Column:
    """Check whether the values differ. Unlike a variance check, this is unaffected by floating-point error."""
    return F.min(column) < F.max(column)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant across them."""
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    denominator = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(
        is_non_constant(paired_x) & is_non_constant(paired_y),
        try_divide(covar_pop(x, y), denominator),
    )
