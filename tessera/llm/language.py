"""Identify the language of texts by fusing several kinds of evidence.

The posterior of each language combines the likelihood of the text under byte trigram models,
the language declared in markup, the language named in the address, and a prior of the host.
Host priors are smoothed towards their domain's and that one towards the corpus's.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import sized, stored
from tessera.sources.tables import read_table

#: Byte trigrams are counted by a hash of this many bits.
TABLE_BITS = 16
#: Trigrams overlap, so a text counts as at most this many independent ones.
MOST_EVIDENCE = 40
#: How often a language declared in markup, or named in an address, is the text's own.
DECLARED_RIGHT, ADDRESS_RIGHT = 0.9, 0.7


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text, digits and signs left out as blanks."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    data = np.where((data < 97) | ((data > 122) & (data < 128)), 32, data).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    # Runs of blanks say nothing about the language.
    codes = codes[(data[:-2] != 32) | (data[1:-1] != 32)]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


class LanguageModel:
    """Log probabilities of hashed trigrams for each language."""

    def __init__(self, languages: Sequence[str], counts: np.ndarray):
        self.languages = list(languages)
        self.table = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts))).astype(np.float32)

    def evidence(self, text: str | None) -> list[float]:
        """Log likelihood of the text for each language, relative to the best; zeros without letters."""
        codes = trigrams(text or "")
        if not len(codes):
            return [0.0] * len(self.languages)
        mean = self.table[codes].mean(axis=0, dtype=np.float64) * min(len(codes), MOST_EVIDENCE)
        return (mean - mean.max()).tolist()


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = 2_500) -> LanguageModel:
    """Count trigrams by language in about ``rows`` rows of each, drawn one by one, so that copies of a text count no more than others.

    A rare language is known however large the corpus is.  Rows without a language or text are left out; with no
    labelled row at all, the model knows no language.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text <> '' and lang <> ''")
    sizes = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "language-sizes")
    drawn = known.join(sized(sizes), "lang").where(F.rand(5) * F.col("size") < rows).select("text", "lang")

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, n = np.unique(np.concatenate([trigrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n})
    # At most one row for each language and table entry reaches the driver.
    counted = (drawn.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code")
               .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((1 << TABLE_BITS, len(languages)))
    if languages:
        counts[counted["code"], counted["lang"].map({x: k for k, x in enumerate(languages)})] = counted["n"]
    return LanguageModel(languages, counts)


def text_evidence(text: Column, model: LanguageModel) -> Column:
    """:meth:`LanguageModel.evidence` of every row, in Arrow batches."""
    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts])
    return evidence.asNondeterministic()(text)


def _said(named: Column, languages: Sequence[str], right: float) -> list[Column]:
    """Log likelihood of a named language for each language; nothing said counts for none."""
    wrong = math.log((1 - right) / max(1, len(languages) - 1))
    known = F.coalesce(named.isin(*languages), F.lit(False))
    return [F.when(~known, 0.0).when(named == x, math.log(right)).otherwise(wrong) for x in languages]


def _softmax(values: list[Column]) -> Column:
    top = F.greatest(*values) if len(values) > 1 else values[0]
    powers = F.transform(F.array(*values), lambda v: F.exp(v - top))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(texts: DataFrame, model: LanguageModel, id_col: str, text_col: str = "text",
             declared: Column | None = None, address: Column | None = None, host: Column | None = None,
             domain: Column | None = None, smoothing: float = 20.0, least: float = 0.5) -> DataFrame:
    """``id_col, language, confidence, accepted`` for every row of ``texts``.

    ``declared`` and ``address`` are languages named by markup and address, ``host`` and ``domain`` the
    groups whose languages serve as priors; each may be left out or null.  ``accepted`` is false for
    a text without letters and where ``confidence``, the posterior of ``language``, is below ``least``.
    Repeated rows are all answered; other columns are left out.  A model that knows no language accepts nothing.
    """
    languages, nothing = model.languages, F.lit(None).cast("string")
    if not languages:
        return texts.select(id_col, nothing.alias("language"), F.lit(None).cast("double").alias("confidence"),
                            F.lit(False).alias("accepted"))
    rows = stored(texts.select(
        F.col(id_col).alias("id"), *[F.coalesce(c if c is not None else nothing, F.lit("")).alias(n) for n, c in (
            ("declared", declared), ("address", address), ("host", host), ("domain", domain))],
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
        text_evidence(F.col(text_col), model).alias("e")), "language-evidence")
    seen = rows.withColumn("p", _softmax([F.get("e", F.lit(k)) for k in range(len(languages))]))

    def shares(keys):
        return [F.sum(F.get("p", F.lit(k))).alias(f"{keys}{k}") for k in range(len(languages))]
    hosts = stored(seen.groupBy("domain", "host").agg(*shares("h")), "language-hosts")
    domains = hosts.groupBy("domain").agg(*[F.sum(f"h{k}").alias(f"d{k}") for k in range(len(languages))])
    whole = domains.agg(*[F.sum(f"d{k}") for k in range(len(languages))]).first()
    all_rows = sum(x or 0 for x in whole) or 1.0

    def smoothed(name, above):
        n = sum(F.col(f"{name}{k}") for k in range(len(languages)))
        return [(F.col(f"{name}{k}") + smoothing * a) / (n + smoothing) for k, a in enumerate(above)]
    corpus = [F.lit(((x or 0) + 1.0) / (all_rows + len(languages))) for x in whole]
    priors = (hosts.join(domains, "domain")
              .select("domain", "host", F.array(*map(F.log, smoothed("h", smoothed("d", corpus)))).alias("prior")))
    fused = [F.get("e", F.lit(k)) + F.get("prior", F.lit(k)) + d + a for k, (d, a) in enumerate(zip(
        _said(F.col("declared"), languages, DECLARED_RIGHT), _said(F.col("address"), languages, ADDRESS_RIGHT)))]
    judged = (rows.join(sized(stored(priors, "language-priors")), ["domain", "host"])
              .withColumn("p", _softmax(fused)).withColumn("confidence", F.array_max("p")))
    best = F.get(F.lit(languages), F.array_position("p", F.col("confidence")).cast("int") - 1)
    return judged.select(F.col("id").alias(id_col), best.alias("language"), "confidence",
                         (F.col("letters") & (F.col("confidence") >= least)).alias("accepted"))


def identify_documents(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Languages of documents, whose ``lang`` column is the declared one and ``source`` the host."""
    return identify(documents, fit(documents), id_col, declared=F.col("lang"), host=F.col("source"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_documents(read_table(spark, input_dir, "documents"))


def page_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The language of every crawled page, with its markup, address and host as evidence."""
    pages = read_table(spark, input_dir, "pages")
    host = F.regexp_extract("url", r"://([^/?#]*)", 1)
    plain = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    texts = pages.select("page_id", plain.alias("text"), host.alias("host"),
                         F.regexp_extract("html", r"<html[^>]*\blang=\"([A-Za-z]+)", 1).alias("declared"),
                         F.coalesce(F.nullif(F.regexp_extract("url", r"://[^/?#]*/([a-z]{2})(?:/|$)", 1), F.lit("")),
                                    F.regexp_extract(host, r"\.([a-z]{2})$", 1)).alias("address"))
    return identify(texts, fit(read_table(spark, input_dir, "documents")), "page_id",
                    declared=F.col("declared"), address=F.col("address"), host=F.col("host"),
                    domain=F.substring_index("host", ".", -2))
