"""Carry a crawl to its end: ask for what is missing, then for what the answers name, until nothing is left.

The crawl keeps its record in one folder:

``requests/round=<n>/``   the paths of each round, written before the first of them is sent
``answers/round=<n>/``    the landed responses, added batch by batch

A crawl that was stopped goes on from this record: it sends only requests that have no answer
yet, and no landed answer is lost. What a stop can cost is the requests in flight, whose
answers nobody received.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantmap.functions import path_base
from tenantmap.session import materialize
from tenantmap.sources.fetch import RESPONSE_DDL
from tenantmap.sources.responses import parse_responses, required_requests, resume_crawl

REQUESTS_DDL = "path STRING, round INT"
ANSWERS_DDL = f"request STRING, {RESPONSE_DDL}, round INT"
BATCH_REQUESTS = 50_000


class CrawlStopped(RuntimeError):
    """Some requests have no answer yet. Running the crawl again with the same folder goes on with them."""


def _stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], ddl)


def best_per_page(responses: DataFrame) -> DataFrame:
    """For each path its latest valid response or, if it has none, its latest one."""
    parsed = parse_responses(responses).select(*responses.columns, "valid")
    order = Window.partitionBy("path").orderBy(F.desc("valid"), F.desc("fetched_at"), F.desc("request_id"))
    return parsed.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place", "valid")


def _next_requests(landed: DataFrame, answers: DataFrame, asked: DataFrame) -> DataFrame:
    """What the answers of one round require that has neither landed before nor been asked for."""
    known = landed.where("valid").select(F.col("base").alias("path")).unionByName(asked.select("path"))
    return required_requests(parse_responses(answers)).select("path").distinct().join(known, "path", "left_anti")


def _ask(spark: SparkSession, requests: DataFrame, fetcher, out: str, round_no: int, batch_requests: int) -> None:
    """Send the requests of a round that have no answer yet and land what comes back, batch by batch."""
    answers = os.path.join(out, "answers")
    answered = _stored(spark, answers, ANSWERS_DDL).select(F.col("request").alias("path")).distinct()
    left = materialize(requests.select("path").join(answered, "path", "left_anti"))
    batches = -(-left.count() // batch_requests)
    for i in range(batches):
        batch = left.where(F.pmod(F.xxhash64("path"), F.lit(batches)) == i)
        pages = best_per_page(fetcher.fetch(batch, keep_answers=True)).withColumn("request", path_base("path"))
        if not fetcher.every_request_answers:  # a list without pages is an answer too
            pages = (batch.select(F.col("path").alias("request")).join(pages, "request", "left")
                     .withColumn("path", F.coalesce("path", "request")))
        pages.withColumn("round", F.lit(round_no)).write.mode("append").partitionBy("round").parquet(answers)
    missing = left.join(_stored(spark, answers, ANSWERS_DDL).select(F.col("request").alias("path")), "path", "left_anti").count()
    if missing:
        raise CrawlStopped(f"{missing} requests of round {round_no} have no answer yet")


def finish_crawl(spark: SparkSession, responses: DataFrame, fetcher, out: str, start: Iterable[str] = (),
                 batch_requests: int = BATCH_REQUESTS) -> DataFrame:
    """Carry out all requests that the landed ``responses`` leave open, and those that follow from the answers.

    ``start`` names further paths of the first round: a crawl from nothing starts from
    ``["groups"]`` with no responses. What has a valid response in ``responses`` is never
    asked for, and nothing is asked for twice. Answers land in ``out`` with their bodies
    unchanged, see :func:`crawl_answers`.

    Returns one row per landed page: ``path, round, request_id, status, n_records``. A request
    without pages has a row of its own path with NULLs.
    """
    landed = materialize(parse_responses(responses).drop("body"))
    path = os.path.join(out, "requests")
    round_no = 1
    while True:
        asked = _stored(spark, path, REQUESTS_DDL)
        if asked.where(F.col("round") == round_no).isEmpty():
            if round_no == 1:
                first = spark.createDataFrame([(p,) for p in start], "path STRING")
                fresh = resume_crawl(landed).select("path").unionByName(first).distinct()
            else:
                fresh = _next_requests(landed, crawl_answers(spark, out, round_no - 1), asked)
            fresh = materialize(fresh)
            if fresh.isEmpty():
                break
            fresh.withColumn("round", F.lit(round_no)).write.mode("append").partitionBy("round").parquet(path)
        _ask(spark, _stored(spark, path, REQUESTS_DDL).where(F.col("round") == round_no), fetcher, out, round_no, batch_requests)
        round_no += 1
    answers = _stored(spark, os.path.join(out, "answers"), ANSWERS_DDL)
    return parse_responses(answers).select("path", "round", "request_id", "status", "n_records")


def crawl_answers(spark: SparkSession, out: str, round_no: int | None = None) -> DataFrame:
    """The responses that a crawl landed in ``out``, in the form of the responses table."""
    answers = _stored(spark, os.path.join(out, "answers"), ANSWERS_DDL).where(F.col("request_id").isNotNull())
    if round_no is not None:
        answers = answers.where(F.col("round") == round_no)
    return answers.select("request_id", "path", "status", "fetched_at", "body")
