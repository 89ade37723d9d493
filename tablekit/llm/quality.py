"""Document quality with hierarchical empirical Bayes.

A logistic classifier turns measurements of a text (symbols, capitals, repeated words and so on) into
evidence for good quality. Sites and their sections have quality levels of their own: what their other
documents look like, shrunk towards the level above. How strongly is estimated from the spread between
sites, so a site with few documents stays close to the global prior. Evidence and prior add up on the
log-odds scale.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize

_EDGE = 1e-4


def text_measures(text: str | None) -> list[float]:
    """Shares of symbols, capitals, digits and lone separators, word repetition and word length.

    A NULL text, or one without words, measures as a single empty word.
    """
    words = (text or "").split() or [""]
    data = np.frombuffer("".join(words).encode("utf-8", "surrogatepass"), dtype=np.uint8)
    size = max(1, len(data))
    upper = np.count_nonzero((data >= 65) & (data <= 90))
    digits = np.count_nonzero((data >= 48) & (data <= 57))
    lower = np.count_nonzero(((data >= 97) & (data <= 122)) | (data >= 128))
    return [
        (len(data) - upper - digits - lower) / size,
        upper / size,
        digits / size,
        sum(len(w) == 1 and not w.isalnum() for w in words) / len(words),
        sum(a == b for a, b in pairwise(words)) / len(words),
        len(set(words)) / len(words) ** 0.9,
        min(size / len(words), 30.0) / 10,
        float(np.log1p(len(words))) / 10,
    ]


def measured(text: Column) -> Column:
    """Column of ``text_measures``."""

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts], dtype=object)

    return measures(text)


def measure_documents(docs: DataFrame, id_column: str, site: Column, section: Column, text_column: str = "text") -> DataFrame:
    """One narrow row per document: id, ``site``, ``section`` and ``measures``, stored for all later steps.

    ``site`` and ``section`` are the host and the part of it that a document comes from; NULL is a site
    of its own. Texts are read only here.
    """
    return materialize(docs.select(F.col(id_column), site.alias("site"), section.alias("section"), measured(F.col(text_column)).alias("measures")))


def fit_quality(labelled: DataFrame, max_rows: int = 200_000) -> LogisticRegressionModel | None:
    """Fit the document classifier on ``measures`` and ``quality`` (1 good, 0 bad).

    Above ``max_rows`` labelled rows, about that many are drawn at random with a fixed seed. Rows
    with a NULL label are ignored; a document labelled twice counts twice. Without both kinds of labels
    there is nothing to learn: None.
    """
    known = materialize(labelled.where("quality is not null").select("measures", F.col("quality").cast("double").alias("label")))
    rows, good = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not rows or good in (0, rows):
        return None
    sample = known if rows <= max_rows else known.sample(max_rows / rows, seed=7)
    return LogisticRegression(regParam=1e-3, maxIter=50).fit(sample.select("label", array_to_vector("measures").alias("features")))


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, total: str, size: str, parent: Column) -> float:
    """How many documents' worth the level above counts, by the method of moments.

    Compares the spread of group means around their parents with what chance alone would give.
    """
    mean = F.col(total) / F.col(size)
    chance = parent * (1 - parent)
    row = groups.where(F.col(size) > 1).agg(
        F.sum(F.col(size) * (mean - parent) ** 2).alias("spread"),
        F.sum(chance).alias("chance"),
        F.sum(F.col(size) * chance).alias("weighted"),
    ).first()
    if row["spread"] is None or not row["weighted"]:
        return 10.0
    between = max((row["spread"] - row["chance"]) / row["weighted"], 1e-3)
    return float(min(max(1 / between - 1, 1.0), 1000.0))


def score_quality(measured_docs: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``evidence``, ``prior`` and ``quality`` (a probability) to the rows of ``measure_documents``.

    A document's prior comes from the other documents of its section and site. Without a model every
    document gets 0.5.
    """
    if model is None:
        return measured_docs.withColumns({"evidence": F.lit(0.0), "prior": F.lit(0.5), "quality": F.lit(0.5)})
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    weighted = F.zip_with("measures", weights, lambda x, w: x * w)
    odds = F.aggregate(weighted, F.lit(float(model.intercept)), lambda a, b: a + b)
    tag = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("\0"))
    scored = measured_docs.withColumns({"_site": tag("site"), "_section": tag("section"), "_odds": odds})
    scored = scored.withColumn("_p", 1 / (1 + F.exp(-F.col("_odds"))))

    sections = materialize(scored.groupBy("_site", "_section").agg(F.sum("_p").alias("section_sum"), F.count(F.lit(1)).alias("section_size")))
    sites = sections.groupBy("_site").agg(F.sum("section_sum").alias("site_sum"), F.sum("section_size").alias("site_size"))
    whole = sections.agg(F.sum("section_sum"), F.sum("section_size")).first()
    base = float(np.clip(whole[0] / whole[1], _EDGE, 1 - _EDGE)) if whole[1] else 0.5
    site_strength = _strength(sites, "site_sum", "site_size", F.lit(base))
    levels = sections.join(sites, "_site")
    section_strength = _strength(levels, "section_sum", "section_size", F.col("site_sum") / F.col("site_size"))

    known = scored.join(bounded_broadcast(levels), ["_site", "_section"], "left")
    site_level = (F.col("site_sum") - F.col("_p") + site_strength * base) / (F.col("site_size") - 1 + site_strength)
    prior = (F.col("section_sum") - F.col("_p") + section_strength * site_level) / (F.col("section_size") - 1 + section_strength)
    evidence = F.col("_odds") - float(np.log(base / (1 - base)))
    return known.withColumns({"evidence": evidence, "prior": prior}).withColumn(
        "quality", 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("prior")))))
    ).drop("_site", "_section", "_odds", "_p", "section_sum", "section_size", "site_sum", "site_size")
