"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns they came with; the last returns their token ids.  Between
stages the documents are written as Parquet and read again, so a later stage
never repeats an earlier one.  Columns beside doc_id, text and source pass
through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm import byte_pairs, exact_dedup, mixing, quality, simhash
from tagsmith.llm.jobs import RANKS, in_fold, vocabulary
from tagsmith.session import new_work_dir
from tagsmith.sources.tables import read_table


def matching(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` joined with ``found`` by doc_id, a null id being an id.  Columns
    of ``found`` beside the id get a prefix that no column of ``docs`` has.  ``found``
    grows with the documents, so it is not broadcast through the driver."""
    prefix = "_"
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    found = found.toDF(*(prefix + c for c in found.columns))
    return docs.join(found.hint("merge"), docs.doc_id.eqNullSafe(found[prefix + "doc_id"]), how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels of the
    documents at hand.  If none of them is labelled, nothing tells good texts from
    bad and all go on.  A null text counts as empty; repeated rows share their fate."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    if not model.trained:
        return docs
    return docs.where(quality.quality_of(F.coalesce("text", F.lit("")), model) >= quality.ACCEPTED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, that of the largest id.  Of rows repeating an id
    and its text one stays; rows repeating an id with other texts stay if one of
    them does."""
    found = exact_dedup.exact_duplicates(docs.where(in_fold(0, 2)), docs.where(~in_fold(0, 2)))
    return matching(docs, found.where("kept").select("doc_id")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near-duplicates, with all rows
    of that id.  Null and empty texts are near-duplicates of each other."""
    found = simhash.near_duplicates(docs)
    return matching(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as many times as the mix takes it; rows repeating an id are
    all taken as often as the one taken most."""
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = matching(docs, copies, "inner")
    return rows.withColumn(rows.columns[-1], F.explode(F.sequence(F.lit(1), rows[rows.columns[-1]]))).select(
        docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of each row; a null or empty text has none."""
    return byte_pairs.encode_texts(docs, vocabulary(RANKS))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_by_source),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
