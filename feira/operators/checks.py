"""Data tests as DataFrame operators.

Each ``*_violations`` function returns the violating rows (or values) of one test; a test
passes when that DataFrame is empty.  ``check_counts`` evaluates several row-level tests of
one table in a single scan, which is what a report wants: one aggregate per table instead of
one job per test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the accepted list, counted per value."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent (an anti join on distinct parent keys)."""
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def shared_identifier_violations(df: DataFrame, identifier: str, owner: str) -> DataFrame:
    """Non-NULL identifiers held by more than one distinct owner."""
    return (df.where(F.col(identifier).isNotNull() & F.col(owner).isNotNull())
            .groupBy(identifier).agg(F.count_distinct(owner).alias("owners"))
            .where(F.col("owners") > 1))


def negative_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of the columns is below zero; zero and NULL pass."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return df.where(cond)


@dataclass(frozen=True)
class RowCheck:
    """A row-level test: ``violates`` is true on a violating row."""

    name: str
    severity: str
    violates: Column


def check_counts(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Evaluate row-level tests of one table in one scan: (check, severity, observed)."""
    agg = df.agg(*[F.count_if(F.coalesce(c.violates, F.lit(False))).alias(f"c{i}")
                   for i, c in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("check"), F.lit(c.severity).alias("severity"),
                 F.col(f"c{i}").cast("bigint").alias("observed"))
        for i, c in enumerate(checks)]))
    return agg.select(stacked.alias("r")).select("r.*")


def count_as_check(violations: DataFrame, name: str, severity: str) -> DataFrame:
    """Count the rows of a violations DataFrame into one report row."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("observed")).select(
        F.lit(name).alias("check"), F.lit(severity).alias("severity"), "observed")
