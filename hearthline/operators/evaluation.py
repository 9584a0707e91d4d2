"""Helpers for efficient array expressions, which Spark interprets rather than compiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, explode


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent Catalyst from inlining its expression.

    Catalyst inlines a plain column's expression into the filters and lambdas that reference it,
    where it is evaluated once per reference or per array element. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(value)))


def if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL IF. Inside a lambda it runs several times faster than a multi-branch `when`."""
    return call_function("if", condition, then, otherwise)
