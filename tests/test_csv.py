"""CSV text lines to records: quoting rules, short records, and a
brute-force check against Python's csv module on the sample file."""

import csv
import io
import os
import random

from shipwise.schemas import EXPORT_COLUMNS
from shipwise.sources.export import export_file_lines, read_order_export_csv, short_csv_records, split_export_files


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no long, text string")


def test_quotes_commas_and_line_breaks(spark):
    header = ",".join(f'"{c}"' if " " in c else c for c in EXPORT_COLUMNS)
    rec = ['DEBIT', '2', '1'] + ['x'] * 50
    rec[8] = '"Tents, big"'
    rec[48] = '"Say ""hi""\nsecond line"'
    texts = [header] + ",".join(rec).split("\n") + ["CASH,1,2"]
    parsed = read_order_export_csv(_lines(spark, texts), bucket_lines=2).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 4]
    assert parsed[1].category_name == "Tents, big"
    assert parsed[1].product_name == 'Say "hi"\nsecond line'
    assert parsed[2].type == "CASH" and parsed[2].shipping_mode == "" and parsed[2].n_fields == 3
    short = short_csv_records(read_order_export_csv(_lines(spark, texts))).collect()
    assert [(r.line_no, r.n_fields) for r in short] == [(4, 3)]


def test_sample_file_against_csv_module(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "export_csv_lines.parquet"))
    ordered = lines.orderBy("line_no").collect()
    text = "\n".join(r.text for r in ordered)
    want = []
    reader = csv.reader(io.StringIO(text, newline=""))
    for rec in reader:
        fields = (rec + [""] * 53)[:53]
        want.append(tuple(fields))
    got = read_order_export_csv(lines).orderBy("line_no").collect()
    assert [tuple(r[c] for c in EXPORT_COLUMNS) for r in got] == want


def test_csv_file_round_trip(spark, data_root, scratch):
    from shipwise.sources.export import read_order_export, read_order_export_files
    from tests.helpers import as_bag
    export = read_order_export(spark, os.path.join(data_root, "sf0.001", "order_export.parquet")).fillna("")
    export.write.options(quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false",
                         ignoreTrailingWhiteSpace="false").csv(f"{scratch}/csv")
    back = read_order_export_files(spark, f"{scratch}/csv", multi_line=True)
    assert as_bag(back.collect()) == as_bag(export.collect())


def test_latin1_file(spark, scratch):
    from shipwise.sources.export import read_order_export_files
    # made-up line with accented text, stored in Latin-1
    fields = ["DEBIT", "3", "2"] + ["x"] * 50
    fields[9] = "Bogotá"
    fields[48] = '"Tienda ""Ñandú"", grande"'
    with open(f"{scratch}/latin1.csv", "w", encoding="latin-1") as f:
        f.write(",".join(fields) + "\n")
    row = read_order_export_files(spark, f"{scratch}/latin1.csv", encoding="ISO-8859-1").first()
    assert row.customer_city == "Bogotá" and row.product_name == 'Tienda "Ñandú", grande'


def test_large_files_are_split_between_and_within_records(spark, scratch):
    draw = random.Random(4)
    fields = ["", "plain", 'a "quoted" word', "comma, here", "line\nbreak", "two\n\n\"breaks\"\r\n", "é", " "]
    os.mkdir(f"{scratch}/files")
    expected = []
    for name in ("a", "b"):
        rows = [[str(i), *[draw.choice(fields) for _ in range(52)]] for i in range(600)]
        with open(f"{scratch}/files/{name}.csv", "w", encoding="latin-1", newline="") as file:
            csv.writer(file).writerows(rows)
        expected += rows
    with open(f"{scratch}/files/c.csv", "w") as file:
        file.write('open,"quote never closed\n')  # must not reach into the next file
    with open(f"{scratch}/files/d.csv", "w") as file:
        file.write("last\n\n")
    expected += [["last", *[""] * 52]]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert export_file_lines(spark, f"{scratch}/files").rdd.getNumPartitions() > 20
        found = [list(r) for r in split_export_files(spark, f"{scratch}/files", f"{scratch}/parsed", "iso-8859-1").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(r for r in found if r[0] != "open") == sorted(expected)
