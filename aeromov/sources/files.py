"""Read delivered report files and the airport file from a folder.

Turns a delivery folder laid out as ``<root>/<source>/<file>`` into the
three raw tables every job starts from (see ``sources.raw``), so the same
validation, conformance and analyses run on files as they arrive:

* ``report_files`` – one row per file, from the file listing (path, size and
  modification time, zero-byte files included). ``file_id`` is a
  64-bit hash of the path, ``delivered_at`` the modification time, and
  ``header`` the first line (null for a zero-byte file).
* ``report_lines`` – one row per line after the header, with its 1-based
  ``line_no``. Files are read as text split into blocks, so a large file is
  read by many tasks; line numbers come from per-block line counts turned
  into per-file offsets (one small row per block), never from gathering a
  file's lines into one task. A line break inside quotes belongs to its field.
* ``airport_directory`` – the airport file's rows with their ``row_no``,
  fields bound to the file's own header.

Invalid UTF-8 bytes are replaced by U+FFFD while reading, which the file
checks then reject.
"""

from __future__ import annotations

import datetime as dt
import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromov.functions import parsing as P
from aeromov.functions.joins import broadcast_if_small
from aeromov.sources.raw import RawTables

# A year in a file name gives the report's dataset when no explicit mapping is given.
DEFAULT_DATASET_PATTERN = r"((?:19|20)[0-9]{2})"
# Blocks (file splits) up to which the per-block offsets are broadcast.
BLOCK_BROADCAST_ROWS = 1_000_000
BYTE_ORDER_MARK = "\ufeff"

DIRECTORY_COLUMNS = ("local", "oaci", "iata", "tipo", "denominacion", "latitud", "longitud", "elev",
                     "uom_elev", "provincia", "uso")


def _turns_quotes(line: str) -> Column:
    """Whether a line has an odd number of quotes, so that a quoted part goes on after it or ends in it."""
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def numbered_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every physical line of the files under ``path`` with its 0-based position in its file.

    Columns: ``file_path``, ``block``, ``position``, ``line``, and ``turns``, the lines with an
    odd number of quotes in the file's earlier blocks. Within a block (file
    split) rows keep file order and their generated ids are consecutive, so
    a line's position is its block's offset plus its rank in the block; the
    offsets are running sums of the blocks' line counts in file order.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(path)
        .select(
            # invalid UTF-8 bytes become U+FFFD, as in delivered line tables
            F.make_valid_utf8("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    blocks = text.groupBy("file_path", "block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.count_if(_turns_quotes("line")).alias("_turns")
    )
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda count: F.coalesce(F.sum(count).over(before), F.lit(0))
    offsets = blocks.select("file_path", "block", "_first", earlier("_n").alias("_offset"), earlier("_turns").alias("turns"))
    # every block but the last of its file fills a partition, so the blocks need no count over the text
    most = len(text.inputFiles()) + text.rdd.getNumPartitions()
    return text.join(broadcast_if_small(offsets, BLOCK_BROADCAST_ROWS, rows=most), ["file_path", "block"]).select(
        "file_path", "block", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("position"), "line", "turns"
    )


def numbered_records(lines: DataFrame) -> DataFrame:
    """The records of ``lines`` (see ``numbered_lines``): a line break inside quotes doesn't end one.

    Columns: ``file_path``, ``position`` (of the record's first line), ``line``. Quotes open
    and close at lines with an odd number of them, and only these are numbered: within their
    block, on from the number in the blocks before. So a record can cross blocks, and no task
    holds a whole file. A quote that is never closed is text, and ends with its line.
    """
    turns = lines.where(_turns_quotes("line")).select("file_path", "block", "position", "turns")
    rank = F.row_number().over(Window.partitionBy("file_path", "block").orderBy("position")) + F.col("turns") - 1
    pairs = turns.withColumn("pair", (rank / 2).cast("long")).groupBy("file_path", "pair")
    spans = pairs.agg(F.min("position").alias("first"), F.max("position").alias("last")).where("first < last")
    inside = spans.select("file_path", "first", F.explode(F.sequence("first", "last")).alias("position"))
    inside = broadcast_if_small(inside, BLOCK_BROADCAST_ROWS, keep=True)

    marked = lines.join(inside, ["file_path", "position"], "left")
    ordered = F.array_sort(F.collect_list(F.struct("position", "line")))
    joined = marked.where("first is not null").groupBy("file_path", F.col("first").alias("position")).agg(
        F.array_join(ordered["line"], "\n").alias("line")
    )
    return marked.where("first is null").select("file_path", "position", "line").unionByName(joined)


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` matching ``glob``: ``path``, ``name`` with its folder, ``folders`` below ``root``, ``length``, ``modificationTime``.

    Listed with the Hadoop file system of the session's configuration (the
    same storage access Spark's readers use). Zero-length files are included:
    Spark's file readers skip them, but a zero-byte delivery still replaces its
    slice. Only file metadata reaches the driver, as in any file listing.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(hadoop_conf)
    rows, above = [], fs.makeQualified(base).depth()
    entries = fs.listFiles(base, True)
    while entries.hasNext():
        status = entries.next()
        path = status.getPath()
        if fnmatch.fnmatchcase(path.getName(), glob):
            # written as Spark's readers name their input files
            parts = path.toString().split("/")
            rows.append((path.toUri().toString().replace(":///", ":/", 1), "/".join(parts[-2:]), parts[above - path.depth() : -1], int(status.getLen()),
                         dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
                         .replace(tzinfo=None)))
    return spark.createDataFrame(rows, "path string, name string, folders array<string>, length bigint, modificationTime timestamp_ntz")


def _strip_bom(c):
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 1 << 30)).otherwise(c)


def read_report_folder(spark: SparkSession, root: str, datasets: dict | None = None,
                       dataset_pattern: str = DEFAULT_DATASET_PATTERN, glob: str = "*.csv", by_folder: bool = False):
    """The ``report_files`` and ``report_lines`` tables of a folder of delivered report files.

    ``datasets`` maps a file name (``source/name``) to its report dataset;
    without it the dataset is the year found in the file name. With ``by_folder``, files
    lie in ``source/dataset/`` below ``root`` instead. A file that was overwritten counts as a new delivery, which replaces the earlier one.
    """
    listing = list_files(spark, root, glob)
    source, name = F.substring_index("name", "/", 1), F.col("name")
    if by_folder:
        source, dataset = F.get("folders", F.lit(0)), F.get("folders", F.lit(1))
    elif datasets:
        mapping = F.create_map(*[F.lit(x) for kv in datasets.items() for x in kv])
        dataset = mapping[name]
    else:
        dataset = F.regexp_extract(F.substring_index("name", "/", -1), dataset_pattern, 1)
    files = listing.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        source.alias("source"),
        dataset.alias("dataset"),
        name.alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        "path",
    )
    lines = numbered_records(numbered_lines(spark, root, glob))
    # one row per path already; saying so lets Spark count the files without reading their lines
    headers = lines.where(F.col("position") == 0).select(
        F.col("file_path").alias("path"), _strip_bom(F.col("line")).alias("header")
    ).dropDuplicates(["path"])
    report_files = files.join(headers, "path", "left").drop("path")
    ids = files.select(F.col("path").alias("file_path"), "file_id")
    report_lines = lines.where(F.col("position") > 0).join(ids, "file_path").select(
        "file_id", F.col("position").alias("line_no"), "line"
    )
    return report_files, report_lines


def read_airport_file(spark: SparkSession, path: str) -> DataFrame:
    """The airport file's rows, fields bound to its header by name, with their 1-based ``row_no``.

    Values are kept as text exactly as written (an empty field is an empty
    string); fields the header lacks are null.
    """
    lines = numbered_records(numbered_lines(spark, path))
    header = lines.where(F.col("position") == 0).select(
        F.col("file_path"), P.header_names(_strip_bom(F.col("line"))).alias("names")
    )
    rows = lines.where((F.col("position") > 0) & (F.col("line") != "")).join(F.broadcast(header), "file_path")
    fields = P.split_fields("line")
    return rows.select(
        F.col("position").alias("row_no"),
        *[F.try_element_at(fields, P.name_position(F.col("names"), c)).alias(c) for c in DIRECTORY_COLUMNS],
    )


def read_delivery_folder(spark: SparkSession, reports_root: str, airport_file: str, **kwargs) -> RawTables:
    """All three raw tables from a folder of report files and the airport file."""
    report_files, report_lines = read_report_folder(spark, reports_root, **kwargs)
    return RawTables(report_files, report_lines, read_airport_file(spark, airport_file))
