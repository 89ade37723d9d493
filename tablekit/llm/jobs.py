"""Jobs over the corpus tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (
    decontamination,
    html_text,
    language,
    licenses,
    mixing,
    neighbours,
    pseudonyms,
    quality,
    ranked_search,
    secret_scan,
    simhash,
    url_trust,
)
from tablekit.sources.feeds import read_feed

URL_RULES = [
    url_trust.UrlRule("block", "net"),
    url_trust.UrlRule("allow", "example.net", "/en/"),
    url_trust.UrlRule("block", "example.com", "/de/"),
    url_trust.UrlRule("allow", "org", "/fr/"),
]


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with their personal identifiers replaced, and how many each had (``replaced``).

    Without a ``key``, it comes from ``pseudonyms.secret_key``.
    """
    return pseudonyms.pseudonymise(read_feed(spark, data_dir, "documents"), key or pseudonyms.secret_key(spark), count_column="replaced")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the general kinds, a digest of where these are, and all spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    general = ("assign", "access", "hex")
    found = secret_scan.find_secrets(read_feed(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in general],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*general))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1, repeating.

    The mix has 150% of all words; no source or document gives more than twice its own.
    """
    every, passages = mixing.mix_sources(read_feed(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    taken = passages.groupBy(F.col("doc_id").alias("id"), F.col("print").alias("of")).agg(F.sum("words").alias("taken"))
    joined = every.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("of")), "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def document_quality(spark: SparkSession, data_dir: str, keep_from: float = 0.5) -> DataFrame:
    """Probability of good quality per document, from its text and the level of its source and language.

    ``keep`` tells whether it reaches ``keep_from``.
    """
    return judged(read_feed(spark, data_dir, "documents"), read_feed(spark, data_dir, "labels"), keep_from)


def judged(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Quality of the given documents, learned from those among them that have a label."""
    measures = quality.measure_documents(docs, "doc_id", F.col("source"), F.col("lang"))
    model = quality.fit_quality(measures.join(labels.select("doc_id", "quality"), "doc_id"))
    scored = quality.score_quality(measures, model)
    return scored.select("doc_id", "evidence", "prior", "quality", (F.col("quality") >= keep_from).alias("keep"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    vectors = read_feed(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name, with the place of the notice."""
    return licenses.find_licenses(read_feed(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers, names or units."""
    return decontamination.find_benchmark_items(read_feed(spark, data_dir, "documents"), read_feed(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_feed(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    return simhash.near_duplicate_groups(read_feed(spark, data_dir, "documents"), shingle_words=3, radius=3)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by rules for hosts and paths and by the links between hosts."""
    return url_trust.judge_pages(read_feed(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_feed(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ranked_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, rare words counting more."""
    return ranked_search.rank_documents(read_feed(spark, data_dir, "documents"), read_feed(spark, data_dir, "benchmark"), k=50)
