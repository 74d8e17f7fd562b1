"""Jobs over inputs that grow or break between runs."""

import os

import pytest
from pyspark.sql import functions as F

from shipwise import jobs
from shipwise.operators.merge import BATCH
from shipwise.plans.upsert import committed_versions
from shipwise.schemas import EXPORT_COLUMNS, HEADER_TEXT
from shipwise.session import source_state
from shipwise.sources.export import read_order_export_csv
from shipwise.sources.warehouse import commit_run, latest_run
from tests.helpers import as_bag, export_frame


def _orders(ids):
    return [{"order_id": str(i), "order_item_id": str(i), "customer_id": "1"} for i in ids]


def test_a_grown_export_is_loaded_again(spark, scratch):
    path = f"{scratch}/order_export.parquet"
    export_frame(spark, _orders(range(1, 4))).write.parquet(path)
    assert jobs.monthly_late_risk(spark, scratch).first().total_orders == 3
    export_frame(spark, _orders(range(4, 9))).write.mode("append").parquet(path)
    assert jobs.monthly_late_risk(spark, scratch).first().total_orders == 8


def test_a_damaged_commit_log_is_an_error(spark, scratch):
    assert latest_run(spark, scratch) is None
    commit_run(spark, scratch, "run", "")
    assert latest_run(spark, scratch) == "run"
    [log] = [f for f in os.listdir(f"{scratch}/_commits") if f.endswith(".parquet")]
    with open(f"{scratch}/_commits/{log}", "wb") as file:  # deliberately corrupted for the test
        file.write(b"not a table")
    os.remove(f"{scratch}/_commits/.{log}.crc")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        latest_run(spark, scratch)


def test_new_batches_continue_the_progress(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    delta = spark.read.parquet(f"{source}/order_export_delta.parquet")
    numbers = sorted(r[0] for r in delta.select(BATCH).distinct().collect())
    spark.read.parquet(f"{source}/order_export.parquet").write.parquet(f"{scratch}/order_export.parquet")
    path = f"{scratch}/order_export_delta.parquet"
    land = lambda few: delta.where(F.col(BATCH).isin(few)).coalesce(1).write.mode("append").parquet(path)

    land(numbers[:5])
    jobs.stream_export_delta(spark, scratch)
    jobs.upsert_export_delta(spark, scratch)
    land(numbers[5:])
    staged, merged = jobs.stream_export_delta(spark, scratch), jobs.upsert_export_delta(spark, scratch)
    assert as_bag(staged.collect()) == as_bag(jobs.stream_export_delta(spark, source).collect())
    assert as_bag(merged.collect()) == as_bag(jobs.upsert_export_delta(spark, source).collect())
    root = source_state(spark, "upsert", f"{scratch}/order_export.parquet", path)
    first, second = committed_versions(spark, root)
    written = spark.read.parquet(f"{root}/runs/{second}/rows")
    assert written.where(F.col(BATCH).isin(numbers[:5])).isEmpty()


def test_a_changed_file_starts_the_progress_over(spark, scratch):
    path = f"{scratch}/files"
    spark.range(3).coalesce(1).write.parquet(path)
    first = source_state(spark, "test", path)
    spark.range(3).coalesce(1).write.mode("append").parquet(path)
    assert source_state(spark, "test", path) == first
    spark.range(9).coalesce(1).write.mode("overwrite").parquet(path)
    assert source_state(spark, "test", path) != first


def _csv(rows):
    quote = lambda v: '"' + v.replace('"', '""') + '"'
    return "\n".join(",".join(map(quote, row)) for row in rows)


def test_csv_files_load_into_the_same_tables(spark, scratch):
    lines = [{**line, "product_description": 'a "big"\ntent, green'} for line in _orders(range(1, 30))]
    frame = export_frame(spark, lines)
    frame.write.parquet(f"{scratch}/order_export.parquet")
    text = _csv([[HEADER_TEXT[c] for c in EXPORT_COLUMNS], *map(list, frame.collect())])
    with open(f"{scratch}/export.csv", "w", encoding="latin-1") as file:
        file.write(text + "\n")
    spark.createDataFrame(list(enumerate(text.split("\n"))), "line_no long, text string") \
        .write.parquet(f"{scratch}/export_csv_lines.parquet")
    expected = as_bag(jobs.load_order_export(spark, scratch).collect())
    assert as_bag(jobs.load_order_export_csv(spark, scratch).collect()) == expected
    assert as_bag(jobs.load_order_export_files(spark, f"{scratch}/export.csv", "iso-8859-1").collect()) == expected


def test_a_very_long_quoted_field(spark):
    row = ["x"] * 53
    row[46] = "long, " * 180_000
    found = read_order_export_csv(spark.createDataFrame([(1, _csv([row]))], "line_no long, text string")).first()
    assert found[1 + 46] == row[46] and found.n_fields == 53
