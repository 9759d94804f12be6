"""Plan-shaping helpers for DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def computed_once(df: DataFrame) -> DataFrame:
    """Fix the computed columns of ``df`` before any later filter sees them.

    The optimizer pushes a filter below the projection that defines its
    columns and inlines their expressions; a filter over many fields of one
    parsed payload would then re-split or re-parse it once per reference.
    Re-emitting the row through a one-element ``inline`` (a generator the
    filter cannot be pushed through) keeps each expression evaluated once
    per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def running_sums(rows: DataFrame, time: str, columns: list[str]) -> DataFrame:
    """``rows`` with each column summed up to its time; days are summed on their own and then shifted."""
    day = F.to_date(time)
    within = Window.partitionBy("_day").orderBy(time)
    days = rows.groupBy(day.alias("_day")).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    shifts = days.select("_day", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    summed = rows.withColumn("_day", day).join(shifts, "_day")
    return summed.select(*[(F.sum(c).over(within) + F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in rows.columns])
