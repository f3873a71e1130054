"""Score documents for toxicity with boosted trees over dense text features.

Features are densities of a lexicon learned from labelled documents, the closeness of its
words to the second person, and rates of capitals, punctuation and disguised spelling.
The trees' margin is calibrated to a probability by isotonic regression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import sized, stored
from tessera.sources.tables import read_table

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "tú ti tus usted ustedes vosotros".split())
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORDS = re.compile(r"[^\W\d_]+")
#: A run of letters, then a digit or sign inside the word, then another letter.  Each run is tried from its start
#: only and never given back in part, so the time grows with the text's length, whatever its words are.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$!*][0-9@$!*\w]*[^\W_]")
#: Letters of a word's start that count as a term of their own: endings vary.
STEM = 4
FEATURES = ("density", "hits", "kinds", "near_second_person", "capitals", "punctuation", "disguised",
            "disguised_hits", "length")


def text_features(text: str, lexicon: dict[str, tuple[float, float]], fold: int) -> list[float]:
    """The feature values of one text.

    Each lexicon term has a weight from either half of the labelled rows.  ``fold`` says which
    half a labelled row belongs to, and only the other half's weight counts for it; -1 takes the mean.
    """
    lowered = text.lower()
    words = WORDS.findall(lowered)
    n = len(words) or 1

    def weight(word: str) -> float:
        known = lexicon.get(word) or lexicon.get(word[:STEM] + "*")
        return 0.0 if known is None else (known[0] + known[1]) / 2 if fold < 0 else known[1 - fold]

    kinds = {w: x for w in set(words) if (x := weight(w)) > 0}
    at = [i for i, w in enumerate(words) if w in kinds] if kinds else []
    near = 0.0
    if at:
        you = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if len(you):
            after = np.searchsorted(you, at)
            gaps = np.abs([you[np.minimum(after, len(you) - 1)] - at, you[np.maximum(after - 1, 0)] - at])
            near = 1.0 / max(1, int(gaps.min()))
    odd = DISGUISED.findall(lowered)
    plain = sum(weight(w.translate(DISGUISES)) > 0 for w in odd)
    total = sum(kinds[words[i]] for i in at)
    size = len(text) or 1
    return [total / n, math.log1p(total), float(sum(kinds.values())), near,
            sum(map(str.isupper, text)) / size if text != lowered else 0.0,
            (text.count("!") + text.count("?")) / size, len(odd) / n, float(plain), math.log1p(len(words))]


def feature_column(text: Column, fold: Column, lexicon: dict[str, tuple[float, float]]) -> Column:
    """:func:`text_features` of every row, in Arrow batches."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series, folds: pd.Series) -> pd.Series:
        return pd.Series([text_features(t or "", lexicon, f) for t, f in zip(texts, folds)])
    return features.asNondeterministic()(text, fold)


def learn_lexicon(labelled: DataFrame, least: int = 2, most: int = 5000) -> dict[str, tuple[float, float]]:
    """Words and word starts that toxic rows hold far more often than others, by half (``fold``).

    The weight is the smoothed share of toxic rows among a term's rows, scaled to 0..1
    above nine tenths."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    terms = labelled.select("toxic", "fold", F.explode(F.array_distinct(F.concat(words, F.transform(
        F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))))).alias("term"))
    toxic = F.col("toxic").cast("long")
    counted = terms.groupBy("term").agg(*[
        F.sum(F.when(F.col("fold") == k, x).otherwise(0)).alias(f"{name}{k}")
        for k in (0, 1) for name, x in (("bad", toxic), ("all", F.lit(1)))])
    share = [F.when(F.col(f"bad{k}") >= least, F.greatest(F.lit(0.0), (
        F.col(f"bad{k}") / (F.col(f"all{k}") + 0.25) - 0.75) * 4)).otherwise(0.0) for k in (0, 1)]
    rows = (counted.withColumn("w0", share[0]).withColumn("w1", share[1]).where("w0 + w1 > 0")
            .orderBy(F.desc(F.col("bad0") + F.col("bad1")), "term").limit(most).collect())
    return {r["term"]: (r["w0"], r["w1"]) for r in rows}


@dataclass
class ToxicityModel:
    """A fitted lexicon, its trees and the calibration steps; ``trees`` is None for a constant score."""
    lexicon: dict[str, tuple[float, float]]
    trees: GBTClassificationModel | None
    margins: list[float]
    levels: list[float]
    base: float

    def score(self, documents: DataFrame, name: str = "score", text_col: str = "text") -> DataFrame:
        """``documents`` with the probability that each text is toxic; a column called ``name`` is replaced."""
        if self.trees is None:
            return documents.withColumn(name, F.lit(self.base))
        made = documents.withColumn("__made", feature_column(F.col(text_col), F.lit(-1), self.lexicon))
        margin = _margin(self.trees, made)
        return margin.withColumn(name, self._calibrated(F.col("__margin"))).drop("__margin")

    def _calibrated(self, margin: Column) -> Column:
        """Linear between calibration steps; a thousandth is the margin's own logistic value,
        which keeps the order of documents on one level."""
        x, y = F.lit(np.array(self.margins)), F.lit(np.array(self.levels))
        k = F.size(F.filter(x, lambda m: m <= margin))
        low, high = F.get(x, k - 1), F.get(x, k)
        inner = F.get(y, k - 1) + (F.get(y, k) - F.get(y, k - 1)) * (margin - low) / (high - low)
        level = F.when(k == 0, F.get(y, F.lit(0))).when(k == F.size(x), F.get(y, k - 1)).otherwise(inner)
        return 0.999 * level + 0.001 / (1 + F.exp(-2 * margin))


def _margin(trees: GBTClassificationModel, made: DataFrame) -> DataFrame:
    out = trees.setFeaturesCol("__features").transform(made.withColumn("__features", array_to_vector("__made")))
    return (out.withColumn("__margin", vector_to_array("rawPrediction")[1])
            .drop("__made", "__features", "rawPrediction", "probability", "prediction"))


def fit(documents: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, rounds: int = 12,
        id_col: str = "doc_id", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most about ``labelled_rows`` of ``labels(id_col, label_col)``, drawn by a hash of the id.

    Rows without a label or without a document are left out.  With no labels, or labels of one kind,
    the model gives every text the share of toxic labels.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    drawn = F.pmod(F.xxhash64(id_col, F.lit("draw")), F.lit(1_000_000))
    known = stored(known.where(drawn < 1_000_000 * labelled_rows / max(1, known.count())), "toxic-labels")
    rows = stored(documents.select(id_col, F.coalesce("text", F.lit("")).alias("text"))
                  .join(sized(known), id_col).select("text", "toxic", F.pmod(
                      F.xxhash64(id_col), F.lit(2)).cast("int").alias("fold")), "toxic-rows")
    n, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad in (0, n):
        return ToxicityModel({}, None, [], [], bad / n if n else 0.0)
    lexicon = learn_lexicon(rows)
    made = stored(rows.select("toxic", feature_column(F.col("text"), F.col("fold"), lexicon).alias("__made"))
                  .withColumn("label", F.col("toxic").cast("double")), "toxic-features")
    trees = GBTClassifier(featuresCol="__features", labelCol="label", maxIter=rounds, maxDepth=3, stepSize=0.3, seed=7).fit(
        made.coalesce(4).withColumn("__features", array_to_vector("__made")))
    steps = IsotonicRegression(featuresCol="__margin", labelCol="label").fit(_margin(trees, made).coalesce(1))
    return ToxicityModel(lexicon, trees, steps.boundaries.toArray().tolist(),
                         steps.predictions.toArray().tolist(), bad / n)


def learnable(id_col: str = "doc_id") -> Column:
    """Rows whose labels may be used; the others measure the score."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 != 1


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, input_dir, "labels").where(learnable()))
    return model.score(documents).select("doc_id", (~learnable()).alias("held_out"), "score",
                                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
