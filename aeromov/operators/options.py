"""Filter option lists of the pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.operators.scopes import AIRLINE_PAGE_DATASET, RECENT_FLOOR


def option_lists(movements: DataFrame, directory: DataFrame, floor: str = RECENT_FLOOR,
                 airline_dataset: str = AIRLINE_PAGE_DATASET) -> DataFrame:
    """Distinct values per option list, keeping null once as an option.

    Lists: 'airline', 'airport', 'movement_type' (all movements),
    'airline_2024' (the airline page's report), 'airline_recent' (dated on or
    after the floor) and 'directory_code'. All movement lists come from one
    pass: each row emits its (list, value) pairs, which are de-duplicated
    with map-side partial aggregation before the shuffle.
    """
    recent = F.col("flight_date") >= F.to_date(F.lit(floor))
    pairs = F.array(
        F.struct(F.lit("airline").alias("list"), F.col("airline").alias("value")),
        F.struct(F.lit("airport").alias("list"), F.col("airport").alias("value")),
        F.struct(F.lit("movement_type").alias("list"), F.col("movement_type").alias("value")),
        F.struct(F.lit(f"airline_{airline_dataset}").alias("list"), F.col("airline").alias("value")),
        F.struct(F.lit("airline_recent").alias("list"), F.col("airline").alias("value")),
    )
    keep = F.array(
        F.lit(True), F.lit(True), F.lit(True),
        F.col("dataset") == airline_dataset,
        F.coalesce(recent, F.lit(False)),
    )
    emitted = movements.select(F.explode(F.arrays_zip(pairs.alias("pair"), keep.alias("keep"))).alias("z"))
    from_movements = emitted.where(F.col("z.keep")).select("z.pair.list", "z.pair.value")
    codes = directory.select(F.lit("directory_code").alias("list"), F.col("code").alias("value"))
    return from_movements.unionByName(codes).distinct()


OPTION_LISTS_SQL = """
SELECT DISTINCT 'airline' AS list, airline AS value FROM M
UNION SELECT DISTINCT 'airport', airport FROM M
UNION SELECT DISTINCT 'movement_type', movement_type FROM M
UNION SELECT DISTINCT 'airline_2024', airline FROM M WHERE dataset = '2024'
UNION SELECT DISTINCT 'airline_recent', airline FROM R
UNION SELECT DISTINCT 'directory_code', code FROM D
"""
