"""From raw documents to a training mix: filter, deduplicate, decontaminate, pseudonymise, mix.

``run`` applies all stages. Each takes ``(spark, docs, data_dir)`` and works on the documents its
predecessor kept; the tables ``labels`` and ``benchmark`` come from ``data_dir``. All stages but the last
return the columns of ``documents``; the last returns the passages of the mix with shard and turn.

Rows without an id pass all filters, since nothing tells which document they are. Rows that share an id
are filtered together. Columns beyond ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontamination, jobs, mixing, pseudonyms, simhash
from tablekit.operators.joins import bounded_broadcast, materialize
from tablekit.sources.feeds import read_feed


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A NULL or blank text is judged as an empty word. Where no labelled document is left, or all have the
    same label, nothing is dropped.
    """
    scores = jobs.judged(docs, read_feed(spark, data_dir, "labels"))
    return docs.join(bounded_broadcast(scores.where("not keep").select("doc_id").distinct()), "doc_id", "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    NULL and blank texts are copies of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. NULL texts hold none."""
    return decontamination.drop_contaminated(docs, read_feed(spark, data_dir, "benchmark"))


def replace_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal identifiers by pseudonyms and bring the text length up to date. NULL texts stay NULL.

    Set ``spark.tablekit.pseudonymKey`` to a secret to get the same pseudonyms in every run.
    """
    return pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The passages of a mix of all sources by weight, with their texts.

    NULL and blank texts have no passages; rows that repeat an id, source and text count once.
    """
    _, passages = mixing.mix_sources(docs)
    return mixing.mixed_texts(docs, passages)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_identifiers),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is stored and read again by the next."""
    docs = read_feed(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES):
            docs = materialize(docs)
    return docs
