"""Reading the wide order-line export.

The export arrives either as a Parquet table of 53 text columns, as CSV
files, or as the physical lines of CSV files stored as rows.  All three
readers return the same 53 ``string`` columns with no type inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA, HEADER_TEXT

# A NULL marker that never occurs in text, so no real value is read as NULL;
# fields the parser still reports as NULL (empty or missing) become ''.
_NO_NULL_MARKER = "\u0000"
# More lines than one task can read; Spark numbers a task's rows below it.
BLOCK_LINES = 2**33
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": _NO_NULL_MARKER,
                "emptyValue": "", "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """The export stored as a Parquet table of 53 text columns."""
    return spark.read.parquet(path).select(*EXPORT_COLUMNS)


def read_order_export_files(spark: SparkSession, path: str, encoding: str = "UTF-8",
                            multi_line: bool = False) -> DataFrame:
    """CSV export files read by position into the 53 text columns.

    Header lines stay in as data rows (see :func:`drop_header_rows`).  Quoted
    line breaks need ``multi_line=True``, which makes each file a single task;
    :func:`split_export_files` reads them in many.  Empty fields are ''.
    """
    opts = dict(_CSV_OPTIONS, header="false", encoding=encoding, multiLine=str(multi_line).lower())
    raw = spark.read.schema(EXPORT_SCHEMA).options(**opts).csv(path)
    return raw.fillna("", subset=EXPORT_COLUMNS)


def export_file_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The physical lines of CSV files, read in as many tasks as the files have
    blocks: ``file``, ``line_no`` (rising within a file, a block's lines from a
    multiple of ``BLOCK_LINES``) and ``text``.

    Works for encodings in which a line break is the byte 10, so not for UTF-16.
    The numbers hold for one reading: store the lines before using them twice.
    """
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    blocks = Window.orderBy("at")  # one row per block of the files
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", at.alias("at"), (F.monotonically_increasing_id() % BLOCK_LINES).alias("row"))
    numbered = lines.select("at").distinct().withColumn("block", F.row_number().over(blocks).cast("bigint"))
    return lines.join(F.broadcast(numbered), "at").select(
        F.col("at.file").alias("file"), (F.col("block") * BLOCK_LINES + F.col("row")).alias("line_no"),
        text.alias("text"))


def split_export_files(spark: SparkSession, path: str, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """CSV export files with quoted line breaks as the 53 text columns.

    Each block of a file is read by a task of its own.  Whether it begins inside
    quotes follows from the number of quotes before it, so one large file needs
    no single reader.  The lines and the parsed rows are stored below ``folder``.
    Blank lines between records are skipped.
    """
    export_file_lines(spark, path, encoding).write.parquet(f"{folder}/lines")
    records = csv_records(spark.read.parquet(f"{folder}/lines"), BLOCK_LINES)
    records = records.withColumn("record", F.regexp_replace("record", "\r\\z", "")).where("record != ''")
    parse_csv_records(records).select(*EXPORT_COLUMNS).write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Remove copies of the header line: rows whose ``type`` and ``order_id``
    equal their header texts exactly.  Every other row is kept, repeats too."""
    return raw.where(~is_header_row())


def is_header_row() -> Column:
    """True for a copy of the header line (NULL never matches)."""
    return F.coalesce(
        (F.col("type") == HEADER_TEXT["type"]) & (F.col("order_id") == HEADER_TEXT["order_id"]),
        F.lit(False),
    )


def csv_records(lines: DataFrame, bucket_lines: int = 1_000_000) -> DataFrame:
    """Group physical CSV lines ``(line_no, text)`` into records.

    A line starts a new record exactly when the lines before it hold an even
    number of double quotes.  That running count is computed per range
    bucket of ``line_no`` plus a running total over the (few) buckets, so no
    window ever spans the whole file.  Where the lines name their ``file``, the
    count starts anew in each, so an open quote ends with its file.  Returns
    ``line_no`` (first physical line of the record) and ``record`` (its lines joined
    by line breaks).
    """
    file = F.col("file") if "file" in lines.columns else F.lit("")
    quotes = F.length("text") - F.length(F.regexp_replace("text", '"', ""))
    bucket = F.floor(F.col("line_no") / F.lit(bucket_lines))
    base = lines.select("line_no", "text", quotes.alias("q"), bucket.alias("b"), file.alias("f"))

    # quotes before each bucket: one row per bucket, so its size is bounded by
    # max(line_no) / bucket_lines
    per_bucket = base.groupBy("f", "b").agg(F.sum("q").alias("bq"))
    over_buckets = Window.partitionBy("f").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("f", "b", F.coalesce(F.sum("bq").over(over_buckets), F.lit(0)).alias("q_before_b"))

    in_bucket = Window.partitionBy("f", "b").orderBy("line_no")
    marked = (
        base.join(F.broadcast(per_bucket), ["f", "b"])
        .withColumn("q_before", F.col("q_before_b") + F.coalesce(
            F.sum("q").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("is_start", F.col("q_before") % 2 == 0)
        .withColumn("start_in_b", F.max(F.when(F.col("is_start"), F.col("line_no"))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # a record can run over a bucket edge: carry the last start forward
    last_start = marked.groupBy("f", "b").agg(F.max(F.when(F.col("is_start"), F.col("line_no"))).alias("ls"))
    last_start = last_start.select("f", "b", F.max("ls").over(over_buckets).alias("prev_start"))
    assigned = marked.join(F.broadcast(last_start), ["f", "b"]).select(
        F.coalesce("start_in_b", "prev_start").alias("record_line"), "line_no", "text")

    joined = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n")
    return assigned.groupBy("record_line").agg(joined.alias("record")).withColumnRenamed("record_line", "line_no")


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Split CSV records into the 53 positional text fields.

    Quotes are removed and a doubled quote is one quote; spaces, case and
    accents are kept.  Empty fields are ''.  Missing trailing fields are ''
    and fields past the 53rd are dropped; ``n_fields`` keeps the number of
    fields the record really had, so that short records can be reported.
    """
    ddl = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS)
    parsed = records.select("line_no", "record", F.from_csv("record", ddl, _CSV_OPTIONS).alias("r"))
    # fields = separators outside quoted sections + 1 (a doubled quote ends
    # one section and begins the next)
    unquoted = F.regexp_replace("record", r'"[^"]*"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    return parsed.select(
        "line_no",
        *[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c) for c in EXPORT_COLUMNS],
        n_fields.alias("n_fields"),
    )


def read_order_export_csv(lines: DataFrame, bucket_lines: int = 1_000_000) -> DataFrame:
    """Parse export file text stored as ``(line_no, text)`` rows: one row per
    CSV record, keyed by the line number of its first physical line, with the
    53 export fields and ``n_fields``."""
    return parse_csv_records(csv_records(lines, bucket_lines))


def short_csv_records(parsed: DataFrame) -> DataFrame:
    """Records that had fewer than the 53 export fields."""
    return parsed.where(F.col("n_fields") < len(EXPORT_COLUMNS)).select("line_no", "n_fields")
