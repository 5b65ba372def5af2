"""Allow and block rules for URLs, matched by a join on short hashes.

A URL expands into every host suffix (``www.example.com``, ``example.com``,
``com``) with every leading folder of its path (nothing, ``/``, ``/en/``). Rules
are stored under the same kind of expression, so one equality join on a short
hash prefix finds the candidates; the full digest and the rest of the rule's
path then confirm them. The rule whose host and path are longest together wins,
then the one with the longer host, then a block rule before an allow rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame) -> DataFrame:
    """``pages`` (a ``url`` column) with ``host`` and ``path``."""
    after = "coalesce(if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), ''), '')"
    rest = pages.withColumn("rest", F.regexp_extract(F.expr(after), r"^[^?#]*", 0))
    return rest.select(
        *pages.columns,
        F.translate(F.substring_index("rest", "/", 1), UPPER, LOWER).alias("host"),
        F.expr("if(instr(rest, '/') > 0, substring(rest, instr(rest, '/')), '')").alias("path"),
    )


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def _leading_folder(path: str) -> str:
    """SQL for a path up to its last slash."""
    return f"substring({path}, 1, length({path}) - length(substring_index({path}, '/', -1)))"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", hash_chars: int = 8) -> DataFrame:
    """One row per row of ``pages`` with its host, path, winning rule and verdict.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule holds for its host and all subdomains when the URL's path
    starts with the rule's path. Rules with a null or empty host hold for nothing.
    Without a rule, ``rule`` is null and the verdict is ``default``. Repeated and
    null page ids keep their rows; other columns of ``pages`` are ignored.
    """
    usable = rules.where(F.length("host") > 0).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    )
    stored = usable.withColumn("rule_digest", _digest(F.col("rule_host"), F.expr(_leading_folder("rule_path"))))
    # no expression deeper than the deepest rule can match
    deepest = usable.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(F.size(F.split("rule_path", "/")) - 1).alias("folders")
    ).first()
    labels, folders = deepest["labels"] or 1, deepest["folders"] or 0

    parts = with_url_parts(pages.select("page_id", "url")).withColumn("row", F.monotonically_increasing_id())
    hosts = F.expr(
        f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))"
    )
    paths = F.expr(
        f"transform(sequence(0, least({folders}, size(split(path, '/')) - 1)),"
        " n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))"
    )
    expressions = (
        parts.withColumn("suffix", F.explode(hosts))
        .withColumn("folder", F.explode(paths))
        .withColumn("digest", _digest(F.col("suffix"), F.col("folder")))
    )
    short = lambda digest: F.substring(digest, 1, hash_chars)
    matched = expressions.join(
        stored,
        (short(expressions.digest) == short(stored.rule_digest))
        & (expressions.digest == stored.rule_digest)
        & F.col("path").startswith(F.col("rule_path")),
        "left",
    )
    rule = F.concat("rule_host", "rule_path")
    order = F.when(
        F.col("rule_host").isNotNull(),
        F.struct(
            F.length(rule).alias("length"),
            F.length("rule_host").alias("host_length"),
            (F.col("rule_verdict") == "block").alias("blocks"),
            rule.alias("rule"),
            F.col("rule_verdict").alias("verdict"),
        ),
    )
    return (
        matched.groupBy("row", "page_id", "host", "path")
        .agg(F.max(order).alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
