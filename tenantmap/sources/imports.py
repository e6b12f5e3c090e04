"""Import of node exports that exist only as CSV files.

One row of the input is one file: its ``path`` and whole text ``content``. A file is an
export if it is named by its UTC minute (``2026-10-01 06:15.csv``) and its first record names
a column ``id``; every other file is rejected with a reason. The files of one minute, such as
one per region, together are one export.

Fields are separated by commas and records end in LF or CRLF. A field in double quotes may
hold both, and doubled quotes. Spark's own CSV reader splits text at line ends before it
knows the quotes and maps columns by place, so each file is read by a small parser in the
task that holds it, one record at a time.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantmap.functions import empty_as_null, strip_wrapping_quotes
from tenantmap.sources import store
from tenantmap.tables import NODE_FIELDS

_NAME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\.csv")
# One field with what ends it. No match at a field's start means that its quote is never closed.
_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"([^,\n]*)|(?!")([^,\n]*))(,|\n|\Z)')
_BATCH_ROWS = 10_000

UNCLOSED_QUOTE = "a quoted field never ends"
NO_EXPORT_NAME = "not named by a minute"
NO_ID_COLUMN = "no column id"


class UnclosedQuote(ValueError):
    """A quoted field goes on to the end of the text."""


def records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text, each as its list of fields. An empty text has none."""
    at, fields = 0, []
    while at < len(text) or fields:
        match = _FIELD.match(text, at)
        if not match:
            raise UnclosedQuote
        quoted, rest, plain, end = match.groups()
        tail = rest if plain is None else plain
        if end == "\n" and tail.endswith("\r"):
            tail = tail[:-1]
        fields.append(tail if quoted is None else quoted.replace('""', '"') + tail)
        at = match.end()
        if end != ",":
            yield fields
            fields = []


def minute_of(path: str) -> dt.datetime | None:
    """The UTC minute that names an export file; None for other names and impossible times."""
    name = path.rsplit("/", 1)[-1]
    if not _NAME.fullmatch(name):
        return None
    try:
        return dt.datetime.strptime(name, "%Y-%m-%d %H:%M.csv").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def inspect(path: str, text: str) -> tuple[dt.datetime | None, list[str], str | None]:
    """Minute and header of an export file, or the reason why it is none."""
    minute = minute_of(path)
    if minute is None:
        return None, [], NO_EXPORT_NAME
    header: list[str] | None = None
    try:
        for record in records(text):
            header = header or record
    except UnclosedQuote:
        return minute, [], UNCLOSED_QUOTE
    return (minute, header, None) if header and "id" in header else (minute, [], NO_ID_COLUMN)


def inspect_files(files: DataFrame) -> DataFrame:
    """Per file ``path``, ``snapshot_ts``, the names in its header ``columns`` and the ``reason`` if it is rejected."""
    kind = pa.schema([("path", pa.string()), ("snapshot_ts", pa.timestamp("us", "UTC")), ("columns", pa.list_(pa.string())), ("reason", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*(batch.column(c) for c in ("path", "content"))):
                minute, columns, reason = inspect(path.as_py(), text.as_py() or "")
                yield pa.RecordBatch.from_pylist([{"path": path.as_py(), "snapshot_ts": minute, "columns": columns, "reason": reason}], kind)

    return files.select("path", "content").mapInArrow(run, "path string, snapshot_ts timestamp, columns array<string>, reason string")


def read_exports(files: DataFrame) -> DataFrame:
    """The node rows of all export files: ``snapshot_ts`` and the export columns, one row per distinct row.

    Columns go by their names in the header; a missing one is NULL, others are ignored, and of
    a repeated name the first counts. One pair of literal quotes around an id is removed, empty
    text is NULL, and rows without an id are dropped.
    """
    kind = pa.schema([("snapshot_ts", pa.timestamp("us", "UTC"))] + [(c, pa.string()) for c in NODE_FIELDS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(c) for c in ("path", "content"))):
                text = content.as_py() or ""
                minute, header, reason = inspect(path.as_py(), text)
                if reason:
                    continue
                places = [header.index(c) if c in header else None for c in NODE_FIELDS]
                rows, held = records(text), []
                next(rows)
                for record in rows:
                    held.append([record[p] if p is not None and p < len(record) else None for p in places])
                    if len(held) == _BATCH_ROWS:
                        yield _batch(minute, held, kind)
                        held = []
                if held:
                    yield _batch(minute, held, kind)

    read = files.select("path", "content").mapInArrow(run, "snapshot_ts timestamp, " + ", ".join(f"{c} string" for c in NODE_FIELDS))
    return (read.withColumn("id", strip_wrapping_quotes("id"))
            .select("snapshot_ts", *[empty_as_null(c).alias(c) for c in NODE_FIELDS])
            .where(F.col("id").isNotNull()).distinct())


def _batch(minute: dt.datetime, rows: list[list[str | None]], kind: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array([minute] * len(rows), kind.field(0).type), *(pa.array(c, pa.string()) for c in zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, schema=kind)


def files_below(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of every file in a folder and its subfolders, in the form the importers read."""
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
            .select(decoded.alias("path"), F.col("value").alias("content")))


def import_exports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Store every export found in ``files`` in the snapshot store at ``root`` and return the stored rows.

    An import of a minute that the store has already takes its place. An export with nothing but a
    header is stored as an empty one. Rejected files are listed with their reasons in the
    store, see :func:`rejected_files`.
    """
    return store.write_exports(spark, read_exports(files), inspect_files(files), root)


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``reason`` of the files that imports into this store rejected."""
    return store.read_import_files(spark, root).where(F.col("reason").isNotNull()).select("path", "reason").distinct()


def column_changes(files: DataFrame) -> DataFrame:
    """Columns that the exports gain or lose: ``old_ts, new_ts, column_name, change``.

    An export has a column if the header of one of its files names it, whatever the values.
    Each export is compared with the one before it. There is one row per export and the order
    of all exports is taken in one task, which reads nothing but their headers.
    """
    exports = (inspect_files(files).where(F.col("reason").isNull())
               .select("snapshot_ts", F.explode("columns").alias("column")).where(F.col("column") != "")
               .groupBy("snapshot_ts").agg(F.collect_set("column").alias("columns")))
    before = Window.orderBy("snapshot_ts")
    pairs = exports.select(F.lag("snapshot_ts").over(before).alias("old_ts"), F.col("snapshot_ts").alias("new_ts"),
                           F.lag("columns").over(before).alias("old"), F.col("columns").alias("new")).where(F.col("old_ts").isNotNull())

    def only(here: str, there: str, change: str) -> Column:
        return F.transform(F.array_except(here, there), lambda c: F.struct(c.alias("column_name"), F.lit(change).alias("change")))

    return pairs.select("old_ts", "new_ts", F.explode(F.concat(only("new", "old", "added"), only("old", "new", "removed"))).alias("c")).select("old_ts", "new_ts", "c.column_name", "c.change")
