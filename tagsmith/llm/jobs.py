"""The operators applied to the tables of one data folder.

Each job is a function of (spark, data_dir) over whole tables:
``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding).  Vocabulary files are read from
``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm import (alignment, byte_pairs, exact_dedup, language_model, mixing, neighbours, packing, passages,
                          quality, simhash, token_files, toxicity)
from tagsmith.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
CATEGORIES = ["low_quality", "toxic"]


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    """Whether a row's doc_id falls in one of ``folds`` parts; no id: the first."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(~in_fold(2, 4)))
    return quality.score_quality(docs, model).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score",
        (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = vocabulary(RANKS, tokenizers)
    ids = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), path, packed=True)
    return byte_pairs.decode_ids(ids, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates, with one half of the documents as the published
    snapshot and the other as the batch that arrives."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.exact_duplicates(docs.where(in_fold(0, 2)), docs.where(~in_fold(0, 2)))


def write_and_read_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents, read back: each one's place and checksum."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"),
                                          vocabulary(TOKENIZER, tokenizers), end_id=0)
    return token_files.read_token_files(files, packed=True).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of earlier ones."""
    cut = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_texts(docs, language_model.NGramModel(docs.where(~in_fold(2, 7))))
    return scores.select("doc_id", in_fold(2, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, the last of the chain's categories; a quarter
    of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = (read_table(spark, data_dir, "labels").where(~in_fold(2, 4))
              .select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic"))
    model = toxicity.train_toxicity(docs, labels, CATEGORIES)
    score = F.element_at("scores", -1)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", in_fold(2, 4).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def pack_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every part of every document lies in sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary(TOKENIZER, tokenizers), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    docs = read_table(spark, data_dir, "documents")
    models = vocabulary(TOKENIZER, tokenizers), vocabulary(PIECES, tokenizers)
    groups = F.col("groups")
    return alignment.align_documents(docs, *models, alignment.count_pairs(docs, *models)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"))
