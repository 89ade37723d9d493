"""Language identification by nearest centroids of TF-IDF weighted character n-grams.

Texts become counts of hashed letter pairs and triples, weighted by inverse document frequency and
scaled to length one. Each language has several centroids, found by clustering a bounded sample of
its labelled texts; a text gets the language of the centroid with the largest cosine. Texts far from
every centroid are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast

SIZE = 2048
UNKNOWN = "und"
_CHUNK = 1 << 18


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the letter pairs and triples of a text in ``SIZE`` hash slots.

    Everything but letters counts as one space, so word starts and ends are part of the n-grams.
    """
    counts = np.zeros(SIZE, dtype=np.float32)
    for start in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[start : start + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = ((codes >= 97) & (codes <= 122)) | (codes >= 0xC0)
        codes = np.where(letter, codes, 32)
        codes = np.concatenate([[32], codes[np.r_[True, letter[1:] | letter[:-1]]], [32]]).astype(np.uint32)
        pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(2246822519)
        triples = (pairs[:-1] ^ np.uint32(0x9E3779B9)) * np.uint32(3266489917) + codes[2:] * np.uint32(668265263)
        for grams in (pairs, triples):
            counts += np.bincount(grams >> np.uint32(21), minlength=SIZE)
    return counts


def _weighted(texts: Iterator[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; tf grows with the logarithm of a count."""
    vectors = np.array([np.log1p(ngram_counts(t)) * idf for t in texts], dtype=np.float32).reshape(-1, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, and unit centroids with the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, docs = np.zeros(SIZE, dtype=np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += ngram_counts(text) > 0
            docs += 1
    yield pd.DataFrame({"slot": np.arange(-1, SIZE), "docs": np.r_[docs, seen]})


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by k-means on the cosine, started from mutually distant vectors."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def fit_languages(labelled: DataFrame, clusters: int = 4, sample_per_language: int = 1000) -> LanguageModel:
    """Learn a model from ``id``, ``text`` and ``lang``; rows with a NULL or no letters are left out.

    Document frequencies cover all rows. Centroids come from about ``sample_per_language`` texts of
    each language, chosen by a hash of the id, so the model's size does not depend on the corpus.
    """
    known = labelled.where("text is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    sums = known.select("text").mapInPandas(_document_frequencies, "slot int, docs long").groupBy("slot").agg(F.sum("docs").alias("docs"))
    seen = np.zeros(SIZE + 1)
    for row in sums.collect():
        seen[row["slot"] + 1] = row["docs"]
    idf = np.log((1 + seen[0]) / (1 + seen[1:])).astype(np.float32) + 1

    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    draw = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    # With the counts broadcast, only the sample is shuffled by language, never all texts.
    chosen = known.join(bounded_broadcast(counts), "lang").where(draw * F.col("texts") < sample_per_language).select("lang", "text")

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        centres = _clusters(_weighted(rows["text"].sort_values(), idf), clusters)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres)})

    found = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>").orderBy("lang").collect()
    centroids = np.array([r["centroid"] for r in found], dtype=np.float32).reshape(-1, SIZE)
    return LanguageModel(idf, centroids, [r["lang"] for r in found])


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", reject_below: float = 0.2) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row.

    A text that is NULL or has no letter, and every text if nothing was learned, is ``und`` with
    score 0 and rejected. Others get the nearest language; ``rejected`` tells that even this one is
    further than ``reject_below`` allows. Columns with these names are replaced, and one named
    ``_guess`` is lost.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=texts.index)
        usable = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        if usable.any() and len(model.languages):
            cosines = _weighted(texts[usable], model.idf) @ model.centroids.T
            best = cosines.argmax(axis=1)
            score = np.clip(cosines.max(axis=1), 0, 1).astype(float)
            out.loc[usable, "lang"] = np.array(model.languages, dtype=object)[best]
            out.loc[usable, "score"] = score
            out.loc[usable, "rejected"] = score < reject_below
        return out

    guess = docs.withColumn("_guess", nearest(F.col(text_column)))
    return guess.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score"), "rejected": F.col("_guess.rejected")}).drop("_guess")
