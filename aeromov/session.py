"""Session helpers.

Library operators never create or configure a session; they take DataFrames.
These helpers are for command-line runs and tests that need a local session,
and for jobs that need a shared folder to write lineage-cutting tables to.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# (coalesces small shuffle partitions and splits skewed ones at run time) and a
# fixed session time zone so date functions never depend on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "aeromov") -> SparkSession:
    """A local session with the recommended settings (for tests and laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("AEROMOV_DRIVER_MEMORY", "8g"))
    # local inputs are small tables of one row group
    builder = builder.config("spark.aeromov.scanPartitions", str(os.cpu_count() if cores == "*" else cores))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write lineage-cutting tables and their own outputs under it when the
    caller gives no explicit location. It must be a shared file system on a
    cluster; the library never picks a machine-local folder by itself.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(
            "no output location given and spark.checkpoint.dir is not set; "
            "set it to a shared folder or pass an explicit path"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
