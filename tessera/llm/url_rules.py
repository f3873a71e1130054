"""Judge URLs by allow and block rules with a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` becomes ``com.example.www.``), so all
subdomains of a rule's host form one interval of the sorted keys, and intervals are either nested
or apart.  Records are range-partitioned by key, every rule is copied to the ranges its
interval touches, and one sorted sweep per range keeps a stack of the rules now open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import interval_of
from tessera.sources.tables import read_table

#: (host, path, verdict)
Rule = tuple[str, str, str]

#: Rules of the page corpus: English pages of example.com are kept on its main site only.
PAGE_RULES: tuple[Rule, ...] = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

LAST = "\U0010ffff"  # sorts behind every character that continues a host key


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path of a URL; both '' without ``://``."""
    there = F.coalesce(F.position(F.lit("://"), url), F.lit(0)) > 0
    rest = F.substr(url, F.position(F.lit("://"), url) + 3)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(there, lower).otherwise(""), F.when(there, path).otherwise("")


def host_key(host: Column) -> Column:
    """Labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One pass over rows sorted by range and key; rules stand before the records they cover."""
    open_rules: list[tuple[str, str, str, str]] = []  # host key, path, name, verdict
    at = None
    for batch in batches:
        found = []
        for cell, key, path, rule, verdict in zip(*(batch[c] for c in ("cell", "key", "path", "rule", "verdict"))):
            if cell != at:
                open_rules, at = [], cell
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, path, rule, verdict))
                continue
            fits = [r for r in open_rules if path.startswith(r[1])]
            found.append(max(fits, key=lambda r: (len(r[2]), r[2]))[2:] if fits else (None, None))
        pages = batch.loc[batch["rule"].isna(), ["id", "host", "path"]].reset_index(drop=True)
        yield pages.join(pd.DataFrame(found, columns=["rule", "verdict"], dtype=object))


def judge(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", id_col: str = "page_id",
          url_col: str = "url", ranges: int = 512, samples_per_range: int = 20) -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains where the path starts with the rule's path; of several, the
    longest decides.  ``rule`` is its host and path, or null where none fits and ``verdict`` is
    ``default``.  A null URL or one without ``://`` has an empty host and path.  Repeated rows are all
    judged; other columns are left out.  An empty table or an empty list of rules is fine.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    # The path and a hash of the id follow the host, so that one large host spans many ranges.
    rows = rows.withColumn("key", F.concat(host_key(F.col("host")), "path", F.lit("\0"),
                                           F.hex(F.xxhash64("id"))))
    share = ranges * samples_per_range / max(1, rows.count())
    drawn = [r[0] for r in rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < share * (1 << 40))
             .select("key").orderBy("key").collect()]
    bounds = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []

    listed = spark.createDataFrame([(h, p, v) for h, p, v in rules], "host string, path string, verdict string")
    listed = listed.withColumn("key", host_key(F.col("host")))
    copies = listed.select(
        F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "host", "path", "key",
        F.concat("host", "path").alias("rule"), "verdict",
        F.explode(F.sequence(interval_of(F.col("key"), bounds),
                             interval_of(F.concat("key", F.lit(LAST)), bounds))).alias("cell"))
    records = rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
                          interval_of(F.col("key"), bounds).alias("cell"))
    kind = rows.schema["id"].dataType.simpleString()
    swept = (records.unionByName(copies).repartition("cell")
             .sortWithinPartitions("cell", "key", F.col("rule").isNull())
             .mapInPandas(_sweep, f"id {kind}, host string, path string, rule string, verdict string"))
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every crawled page judged by the rules of the page corpus."""
    return judge(read_table(spark, input_dir, "pages"), PAGE_RULES)
