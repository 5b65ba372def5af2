"""Raw inputs as delivered.

Three tables describe a delivery folder:

* ``report_files``      – one row per delivered report file: ``file_id``,
  ``source`` (upload folder), ``dataset`` (the report year, the catalog key),
  ``file_name``, ``delivered_at`` and the raw ``header`` line (null for a
  zero-byte file).
* ``report_lines``      – one row per data line: ``file_id``, ``line_no``
  (1-based, header not counted) and the raw ``line``.
* ``airport_directory`` – the airport file split into its text columns, with
  its ``row_no``.

They are read as Parquet so filters and column selections reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REPORT_FILES = "report_files"
REPORT_LINES = "report_lines"
AIRPORT_DIRECTORY = "airport_directory"
SCAN_PARTITIONS = "spark.aeromov.scanPartitions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as the session setting ``SCAN_PARTITIONS`` says; as it is if unset.

    Parquet splits at row groups, so a small table written as one row group is read by
    one task. Set it for such tables only: it shuffles every row.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


@dataclass(frozen=True)
class RawTables:
    """The three raw tables of one delivery folder."""

    report_files: DataFrame
    report_lines: DataFrame
    airport_directory: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(
            report_files=read_table(spark, base_dir, REPORT_FILES),
            report_lines=spread(read_table(spark, base_dir, REPORT_LINES)),
            airport_directory=read_table(spark, base_dir, AIRPORT_DIRECTORY),
        )
