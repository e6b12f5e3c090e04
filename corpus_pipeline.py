"""From raw documents to packed training sequences.

``STAGES`` holds the steps in order. Each takes ``(spark, docs, tables_dir)``; all but the
last return documents with the columns they came with. :func:`run` applies them to the
``documents`` table and stores every intermediate result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantmap.llm import near_duplicates, packing, quality, repeats
from tenantmap.llm.exchange import one_row_per_id, stored
from tenantmap.llm.jobs import compression_curve, tokenizer_file
from tenantmap.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those with a null or blank text among them.

    A ``labels`` table, if there is one, says which documents show how far good text compresses.
    """
    return quality.keep_good(docs, compression_curve(spark, docs, tables_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates (five-word shingles, similarity 0.8).

    Of rows that share an id one stays.
    """
    return near_duplicates.keep_first(one_row_per_id(docs), width=5, percent=80)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs).where(F.trim("text") != "")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 4,096 ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder of Parquet tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
