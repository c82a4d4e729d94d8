"""Allow and block rules for hosts and paths, applied by a sorted range join.

A rule covers a host with its subdomains, and the paths that begin with the
rule's path. Written with the host's labels reversed (``org.example/es/``), a
rule is the interval of all keys that begin with it. Rules and addresses are
sorted together; passing over them in that order, the rules open at an address
are the latest rule before it and the rules around that one, its stack.
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm import tables as t

DEFAULT_VERDICT = "allow"

# (host, path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else ``''``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else ``''``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column, depth: Column | None = None) -> Column:
    """Reversed host labels (the last ``depth`` of them) and the path as one sortable key."""
    labels = F.reverse(F.split(host, r"\."))
    if depth is not None:
        labels = F.slice(labels, F.lit(1), depth)
    return F.concat(F.array_join(labels, "."), path)


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule key with its stack: itself and every rule that encloses it."""
    length = F.length("host") + F.length("path")
    one = (
        rules.select("host", "path", "verdict")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # "block" is the larger word
        .select(_key(F.col("host"), F.col("path")).alias("key"),
                F.struct(length.alias("length"), F.length("host").alias("host_length"),
                         F.concat("host", "path").alias("rule"), "verdict",
                         _key(F.col("host"), F.col("path")).alias("start")).alias("entry"))
    )
    starts = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))
    inner = one.select("key", F.explode(starts).alias("outer_key"))
    outer = one.select(F.col("key").alias("outer_key"), "entry")
    return inner.join(outer, "outer_key").groupBy("key").agg(F.collect_list("entry").alias("stack"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct ``(host, path)`` of ``urls``; addresses without one are absent.

    ``rules`` has ``host``, ``path`` (from ``/``) and ``verdict``. Of rules given
    twice, ``block`` wins; of two equally long ones, that with the longer host.
    Returns ``host, path, rule, verdict``. Addresses are split over tasks by
    ranges of keys, so a host with any share of the rows takes many tasks.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    stacks = _rule_stacks(rules)
    levels = F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max(1, depth))))
    probes = urls.select("host", "path").distinct().withColumn("depth", F.explode(levels)).select(
        _key(F.col("host"), F.col("path"), F.col("depth")).alias("key"), "host", "path",
    )
    events = stacks.select("key", F.lit(0).alias("kind"), F.lit("").alias("host"), F.lit("").alias("path"), "stack")
    events = events.unionByName(probes.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    order = ["key", "kind", "host", "path"]
    swept = t.staged(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "url-events")

    latest = swept.where("kind = 0").groupBy("part").agg(F.max_by("stack", "key").alias("last_stack"))
    parts = swept.groupBy("part").agg(F.count(F.lit(1)).alias("n")).join(latest, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = parts.select("part", F.last("last_stack", ignorenulls=True).over(earlier).alias("carried"))

    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_stack = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), "carried")
    active = F.filter("open", lambda rule: F.col("key").startswith(rule["start"]))
    return (
        swept.join(carried, "part").withColumn("open", latest_stack).where("kind = 1")
        .select("host", "path", F.array_max(active).alias("best")).where("best is not null")
        .groupBy("host", "path").agg(F.max("best").alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Every row of ``pages`` as ``row`` with ``host``, ``path``, ``rule`` and ``verdict``.

    An address without a rule gets a NULL ``rule`` and the verdict ``default``;
    so does a NULL address or one without ``://``, whose host and path are ``''``.
    """
    placed = pages.select(t.whole_row(pages), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = match_rules(placed, rules)
    return placed.join(found, ["host", "path"], "left").select(
        "row", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of the standing rules for every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(t.read(spark, tables, "pages"), rules).select("row.page_id", "host", "path", "rule", "verdict")
