"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a template. Spark sums per host how much running text
lies under each container path (tags with their classes, digits left out) and how
often a part of the template shows the same text. The deepest path that holds most
of the host's text is the main one. Text beside it belongs to the article as well,
such as a heading or an opening, unless the host's pages repeat it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromov.llm.textbatch import per_batch, schema_with
from aeromov.session import new_run_dir

SHARE = 0.75  # of a host's text that its main path holds at least, and of a part's pages that repeat one text
ROOT = ""

TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""(?<![\w:.-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""(?<![\w:.-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

CONTAINERS = frozenset("div section article main table blockquote figure details center".split())
#: Elements that hold no text of the article.
LEFT_OUT = frozenset(
    "nav header footer aside form menu dialog head title script style noscript template textarea select button"
    " iframe object svg math canvas audio video".split()
)
RAW = frozenset("script style textarea title noscript iframe".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav"
    " navbar navigation breadcrumb breadcrumbs header masthead footer comment comments disqus replies respond cookie cookies"
    " consent notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social"
    " related recommended widget widgets pagination pager toolbar skip".split()
)
#: Such words that mark the article's own heading instead, within an article.
HEADINGS = frozenset("header masthead".split())


def _value(match: re.Match | None) -> str:
    return next((v for v in match.groups() if v), "") if match else ""


@lru_cache(100_000)
def _surrounds(attributes: str, inside: bool) -> bool:
    words = " ".join(_value(m) for m in NAMES.finditer(attributes))
    found = SURROUNDINGS.intersection(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower()))
    return bool(found - HEADINGS if inside else found)


@lru_cache(100_000)
def _step(tag: str, attributes: str) -> str:
    """A container's part of a path: its tag and classes, without digits."""
    classes = re.sub(r"\d+", "", _value(CLASS.search(attributes))).split()
    return ".".join([tag, *sorted(set(classes))])


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of running text outside the surroundings, each with its container path."""
    blocks: list[tuple[str, str]] = []
    pieces: list[str] = []
    opened: list[tuple[str, str]] = []  # containers: tag, path
    left_out: list[str] = []  # open elements from the first that is left out
    at, end = 0, len(page)

    def close_block() -> None:
        if pieces:
            if text := " ".join("".join(pieces).split()):
                blocks.append((opened[-1][1] if opened else ROOT, text))
            pieces.clear()

    while at < end:
        match = TOKEN.search(page, at)
        text = page[at : match.start() if match else end]
        if text and not left_out:
            pieces.append(html.unescape(text) if "&" in text else text)
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        closing, tag, attributes = match[1], match[2].lower(), match[3]
        if tag in RAW and not closing:
            # no markup counts before the element's own end
            over = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = over.end() if over else end
            close_block()
            continue
        if tag not in INLINE:
            close_block()
        if left_out:
            if closing and tag in left_out:
                del left_out[len(left_out) - 1 - left_out[::-1].index(tag) :]
            elif closing and tag in ("article", "main", "body", "html"):
                left_out.clear()  # an element that was never closed ends with what holds it
            elif not closing and (tag in left_out or tag in CONTAINERS or tag in LEFT_OUT) and not attributes.endswith("/"):
                left_out.append(tag)
            if left_out or tag not in CONTAINERS:
                continue
        if closing:
            if tag in CONTAINERS and any(tag == t for t, _ in opened):
                while opened.pop()[0] != tag:
                    pass
            continue
        inside = any(t in ("article", "main") for t, _ in opened)
        if (tag in LEFT_OUT and not (tag == "header" and inside)) or (
            tag not in ("html", "body", "article", "main") and attributes and _surrounds(attributes, inside)
        ):
            if not attributes.endswith("/") and tag not in ("img", "br", "hr", "input", "link", "meta"):
                left_out.append(tag)
        elif tag in CONTAINERS and not attributes.endswith("/"):
            opened.append((tag, f"{opened[-1][1] if opened else ROOT}/{_step(tag, attributes)}"))
    close_block()
    return blocks


def parts_of(path: str) -> Iterator[str]:
    """The parts of a page that a block at ``path`` belongs to.

    These are the loose text of its container, written with a slash at the end, and all containers around it.
    """
    yield f"{path}/"
    while path != ROOT:
        yield path
        path = path.rpartition("/")[0]
    yield ROOT


def part_votes(blocks: list[tuple[str, str]]) -> dict[str, tuple[int, int]]:
    """Characters and a hash of the text in every part of a page."""
    votes: dict[str, tuple[int, int]] = {}
    for path, text in blocks:
        own = int.from_bytes(blake2b(text.encode(), digest_size=8).digest())
        for part in parts_of(path):
            size, before = votes.get(part, (0, 0))
            votes[part] = size + len(text), hash((before, own))
    return votes


def text_under(blocks: list[tuple[str, str]], repeated: Collection[str] | None) -> str:
    """The page's text outside the ``repeated`` parts; all of it when nothing else is there."""
    found = [text for path, text in blocks if not repeated or not any(part in repeated for part in parts_of(path))]
    return " ".join(found or [text for _, text in blocks])


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty when there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def repeated_parts(pages: DataFrame) -> DataFrame:
    """One row per ``host`` with the parts beside its main path whose text its pages repeat (``repeated``)."""

    def start():
        def vote(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                votes = part_votes(text_blocks(page or ""))
                rows += [(host, part, size, text, votes[ROOT][1]) for part, (size, text) in votes.items()]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * len(kinds)
            arrays = [pa.array(v, k) for v, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["host", "part", "size", "text", "page"])

        return vote

    spark = pages.sparkSession
    hosts = pages.select(host_of(F.col("url")).alias("host"), "html")
    votes = hosts.mapInArrow(per_batch(start), "host string, part string, size long, text long, page long")
    texts = votes.groupBy("host", "part", "text").agg(
        F.count("*").alias("pages"), F.sum("size").alias("size"), F.min("page").alias("low"), F.max("page").alias("high")
    )
    differ = F.col("low") != F.col("high")
    folder = new_run_dir(spark, "page-parts")
    # written out, as it is read three times
    texts.groupBy("host", "part").agg(
        F.sum("pages").alias("pages"),
        F.sum("size").alias("size"),
        F.max(F.struct("pages", differ.alias("differ"))).alias("top"),
        (F.min("low") != F.max("high")).alias("differ"),
    ).write.parquet(folder)
    parts = spark.read.parquet(folder)

    part, main = F.col("part"), F.col("best.part")
    whole = parts.where(part == ROOT).select("host", F.col("size").alias("whole"))
    depth = F.length("part") - F.length(F.replace("part", F.lit("/"), F.lit("")))
    best = (
        parts.where(~part.endswith("/"))
        .join(whole, "host")
        .where(F.col("size") >= SHARE * F.col("whole"))
        .groupBy("host")
        .agg(F.max(F.struct(depth.alias("depth"), "size", "part")).alias("best"))
    )
    # copies of one page repeat its article too: loose text and parts of an article need pages that differ otherwise
    close = part.endswith("/") | part.rlike(r"/(article|main)[./]|/(article|main)$")
    repeats = (F.col("top.pages") >= SHARE * F.col("pages")) & F.when(close, F.col("top.differ")).otherwise(F.col("differ"))
    of_main = (part == main) | part.startswith(F.concat(main, F.lit("/"))) | main.startswith(F.concat(part, F.lit("/")))
    return parts.where(repeats).join(best, "host").where(~of_main).groupBy("host").agg(F.collect_list("part").alias("repeated"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (with ``html``).

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one space. A null or empty page gives an empty text;
    pages without a host count as one host. Other columns are ignored.
    """
    spark = pages.sparkSession
    # written out, so that Spark knows the size and sends the parts to the pages only where they are few
    folder = new_run_dir(spark, "repeated-parts")
    repeated_parts(pages).write.parquet(folder)
    chosen = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(spark.read.parquet(folder), "host", "left")

    def start():
        def extract(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            rows = zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist())
            texts = pa.array([text_under(text_blocks(page or ""), repeated) for page, repeated in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

        return extract

    schema = schema_with(pages.select("page_id", "url"), "text string")
    return chosen.select("page_id", "url", "html", "repeated").mapInArrow(per_batch(start), schema)
