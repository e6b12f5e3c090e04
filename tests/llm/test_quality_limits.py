"""Compression limits learnt from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from tenantmap.llm import quality


def test_learnt_limits_part_good_from_bad_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    # Learnt from one half of the labelled documents, judged on the other.
    curve = quality.learn_curve(docs, labels.where("doc_id % 2 = 0"))
    other = labels.where("doc_id % 2 = 1").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = quality.quality_report(docs, curve).where("NOT base_failed").join(other, "doc_id")
    share = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.3

    # The good ones, letter for letter in Cyrillic, fare no worse.
    latin = "abcdefghijklmnopqrstuvwxyzäöüßéèçñóíABCDEFGHIJKLMNOPQRSTUVWXYZ"
    script = {ord(c): 0x400 + i for i, c in enumerate(latin)}
    good = [r["text"].translate(script).encode() for r in docs.join(other.where("quality = 1"), "doc_id").collect() if r["text"]]
    figures = quality.judge(good, curve)
    assert np.mean(np.array(figures["kept"])[~np.array(figures["base_failed"])]) > 0.97


def test_curve_ignores_wrong_labels_and_needs_enough_of_them(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(300, 9000, 2000)
    ratios = 2 ** (-0.1 * np.log2(sizes) + rng.normal(0, 0.03, 2000))
    clean = quality.fit_curve(sizes, ratios)
    ratios[:20] /= 3  # repetitive texts that someone called good
    curve = quality.fit_curve(sizes, ratios)
    assert abs(curve.lowest(2000) - clean.lowest(2000)) < 0.01 and 0.9 < curve.lowest(2000) / 2000 ** -0.1 < 0.97
    assert curve.lowest(100_000) == quality._limits(100_000)[0]
    assert quality.fit_curve(sizes[:49], ratios[:49]) is None

    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None), (None, "x"), (3, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, 1), (None, 1), (9, None)], "doc_id long, quality int")
    assert quality.learn_curve(docs, labels) is None and quality.learn_curve(docs.limit(0), labels.limit(0)) is None
