"""Running totals over a whole table, without one task that sees every row."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aeromov.session import new_run_dir


def with_running_totals(rows: DataFrame, order: list[Column], **amounts: Column) -> DataFrame:
    """``rows`` with, for each named amount, its sum over all rows that come before in ``order``.

    The rows are dealt by ranges of ``order`` and written to the shared folder; each
    range sums its own rows and starts from the total of the ranges before it. Only one
    number per range and amount passes through the driver. ``order`` must tell rows
    apart, or equal ones share out their places by chance. Null amounts count as 0.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "ranges")
    counted = rows.withColumns({name: F.coalesce(amount, F.lit(0)).cast("long") for name, amount in amounts.items()})
    counted.repartitionByRange(*order).withColumn("_range", F.spark_partition_id().cast("long")).write.parquet(folder)
    ranges = spark.read.schema(StructType([*counted.schema.fields, StructField("_range", LongType())])).parquet(folder)

    totals = sorted(ranges.groupBy("_range").agg(*(F.sum(name).alias(name) for name in amounts)).collect())
    starts = [accumulate((total[name] for total in totals), initial=0) for name in amounts]
    before = [(total["_range"], *start) for total, *start in zip(totals, *starts)]
    fields = ["_range long", *(f"_before_{name} long" for name in amounts)]
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.join(F.broadcast(spark.createDataFrame(before, ", ".join(fields))), "_range")
        .withColumns({name: F.coalesce(F.sum(name).over(within), F.lit(0)) + F.col(f"_before_{name}") for name in amounts})
        .select(*rows.columns, *(name for name in amounts if name not in rows.columns))
    )
