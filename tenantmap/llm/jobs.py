"""The training-data jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenantmap.llm import alignment, bpe, near_duplicates as near, packing, pages, passages, quality, repeats, scoring, shards, vectors
from tenantmap.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bpe.encoding_digests(_table(spark, tables_dir, "documents"), tokenizer_file())


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), keep_ids=False)


def compression_curve(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.Curve | None:
    """What the ``labels`` table teaches about good documents; None for a folder without that table."""
    try:
        labels = _table(spark, tables_dir, "labels")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return quality.learn_curve(docs, labels)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _table(spark, tables_dir, "documents")
    return quality.quality_report(docs, compression_curve(spark, docs, tables_dir)).drop("ratio", "bad_chunks", "n_chunks")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shards.shard_documents(_table(spark, tables_dir, "documents"), 24)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near.near_duplicates(_table(spark, tables_dir, "documents"), width=4)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeats.removal_report(_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_pages(_table(spark, tables_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_documents(_table(spark, tables_dir, "documents"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte-level and the piece vocabulary of the folder that ``TOKENIZER_DIR`` names, aligned over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment_report(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model"))


def cut_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passages.removal_report(_table(spark, tables_dir, "documents"))
