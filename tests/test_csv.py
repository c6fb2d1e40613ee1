"""Test CSV ingestion from table and folder deliveries against Python's csv module."""

import collections
import csv
import datetime as dt
import gzip
import io
import re

import pyarrow.parquet as pq
import pytest

from cartload.plans.build import warehouse_from_csv
from cartload.plans.load import csv_reviews_load, csv_sources_load
from cartload.sources import csv_records
from cartload.sources.deliveries import FolderDelivery, open_delivery
from cartload.sources.schemas import COLUMNS, SOURCES
from cartload.storage.store import Store
from cartload.streaming.ingest import stream_file_ingest
from tests.comparison import assert_same_rows
from tests.made_up import at, make_record, write_exports

REVIEW_HEADER = ",".join(COLUMNS["raw_reviews"])
PAYMENT_HEADER = ",".join(COLUMNS["raw_payments"])
TIMES = "2017-10-15 00:00:00,2018-02-28 23:59:59"
AMOUNTS = ("-0.5", "7", '"12,50"', "n/a", "1e3", "NaN", "1d", "")

# Synthetic files with deliberate edge cases and malformed records.
EDGE_CASE_FILES = {
    "reviews/quoted header + mark 100%.csv": (
        '\ufeff"' + REVIEW_HEADER.replace(",", '","') + '"\r\n'
        f'"r1","o1","5","","a ""b"", c\n\nd",{TIMES}\r\n\r\n'
        f'r2,o2,10, padded ,"ends with \\",{TIMES}\n'
        f'#3,o3,,\\N,"""",{TIMES}\r\n'
        f'r4,o4,0,null,"{"é🙂, " * 20_000}",,'
    ),
    "reviews/mixed.csv": (
        f"\n{REVIEW_HEADER}\n"
        f'r5,o5,1,""""" ","\\""e\u0301\\\\",{TIMES}\r\n'
        "r6,o6,1,\ufeff,\u2028,,\r\n"
        ",,,,,,\n"
        "r7,o7,1,,,\n"
        "r8,o8,1,,,,,\n"
        "r9,o9,4.0,,,,\n"
        "r10,o10,99999999999,,,,\n"
        "r11,o11,1,,,2018-02-30 00:00:00,\n"
        "r12,o12,1,,,2018-02-01,\n"
        "r13,o13,1,,,2018-02-01 24:00:00,\n"
        "r14,o14,1,,,2018-2-1 1:00:00,\n"
        "   \n"
    ),
    "reviews/header.csv": REVIEW_HEADER,
    "reviews/nothing.csv": "",
    "payments/numbers.csv": PAYMENT_HEADER
    + "".join(f"\no,1,boleto,1,{n}" for n in AMOUNTS),
    "payments/header.csv": PAYMENT_HEADER + "\r\n",
    "sellers/zeros.csv": "a,b,c,d\ns1,01037,,LU\ns1,01037,,LU\n",
    "sellers/one quote.csv": 'a,b,c,d\ns1,1,tela 12",LU\ns2,2,"x\ny",LU\ns3,3,z,LU\n',
    "sellers/two quotes.csv": 'a,b,c,d\ns1,1,12",LU\ns2,2,x,LU\ns3,3,14",LU\ns4,4,y,LU',
    "payments/stray quotes.csv": PAYMENT_HEADER
    + '\no,1,12",1,1\no,2,,1,2\no,3,a"b,1,3\no,4,,1,4',
    "returns/unknown.csv": "a\n1\n",
}


def cast_value(text, dtype):
    if text == "" or dtype == "string":
        return text or None
    if dtype == "timestamp_ntz":
        value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        is_valid = str(value) == text
    elif dtype == "double":
        value = float(text)
        is_valid = not re.search("[a-zA-Z]", text)
    else:
        value = int(text)
        is_valid = abs(value) < 2 ** (31 if dtype == "int" else 63)
    if not is_valid:
        raise ValueError(text)
    return value


def parse(files, source):
    """Return a source's valid records as (file name, *values) and each invalid one's file name."""
    csv.field_size_limit(10**7)
    valid = []
    invalid = []
    dtypes = COLUMNS[f"raw_{source}"].values()
    for name, content in files.items():
        if name.startswith(f"{source}/"):
            reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
            for fields in list(filter(None, reader))[1:]:
                try:
                    valid.append(
                        (
                            name,
                            *(
                                cast_value(*cell)
                                for cell in zip(fields, dtypes, strict=True)
                            ),
                        )
                    )
                except ValueError:
                    invalid.append(name)
    return valid, invalid


def accepted(records):
    return records.where("reason IS NULL").drop("reason", "record")


def rejected(records):
    return records.where("reason IS NOT NULL").select("file_name", "reason", "record")


def as_table(folder, files):
    rows = [
        make_record("source_files", name, name.split("/")[0], at("2018-12-31"), content)
        for name, content in files.items()
    ]
    return write_exports(folder, source_files=rows)


def as_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


@pytest.fixture(params=[as_table, as_folder])
def deliver(request, tmp_path):
    return lambda files: request.param(tmp_path / "delivery", files)


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    rows = pq.read_table(f"{sample_dir}/source_files.parquet").to_pylist()
    return {row["file_name"]: row["content"] for row in rows}


@pytest.mark.parametrize("source", ["reviews", "payments", "sellers", "orders"])
def test_edge_case_records_match_reference_parser(spark, at_scale, deliver, source):
    records = open_delivery(spark, deliver(EDGE_CASE_FILES)).records(source)
    valid, invalid = parse(EDGE_CASE_FILES, source)
    assert_same_rows(accepted(records), valid)
    assert_same_rows(rejected(records).select("file_name"), zip(invalid))


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("lines_per_block", [1, 7])
def test_quoted_values_are_parsed_across_split_boundaries(
    spark, at_scale, small_splits, deliver, monkeypatch, lines_per_block
):
    comment = '"' + 'a line\n\n""quoted"", and more\n' * 5 + '"'
    lines = (
        f'r{n},o,{n},"two\nlines",{comment},,\r\n\r\ns{n},o",n/a,,,,\n'
        for n in range(500)
    )
    files = EDGE_CASE_FILES | {
        "reviews/huge.csv": f"\ufeff{REVIEW_HEADER}\n{''.join(lines)}"
    }
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", lines_per_block)
    records = open_delivery(spark, deliver(files)).records("reviews")
    valid, invalid = parse(files, "reviews")
    assert_same_rows(accepted(records), valid)
    assert_same_rows(rejected(records).select("file_name"), zip(invalid))


@pytest.mark.parametrize("lines_per_block", [3, 1000])
def test_unclosed_quote_rejects_only_its_own_line(
    spark, deliver, monkeypatch, lines_per_block
):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", lines_per_block)
    monkeypatch.setattr(csv_records, "MAX_RECORD_CHARS", 200)
    prefix = 'a,b,c,d\nbad,1,"open,LU\n'
    valid_line = "good,1,city,LU\n"
    files = {
        "sellers/never closed.csv": prefix + valid_line * 5,
        "sellers/closed far on.csv": prefix
        + valid_line * 50
        + 'good,1,12",LU\ngood,1,"a\nb",LU',
    }
    records = open_delivery(spark, deliver(files)).records("sellers")
    counts = records.groupBy("seller_id", "record").count()
    assert_same_rows(counts, [("good", None, 57), ("bad", 'bad,1,"open,LU', 2)])


def test_every_source_file_is_loaded_or_reported(spark, tmp_path):
    names = (
        "sellers/a.csv",
        "sellers/2018/a.csv",
        "sellers/c.CSV",
        "sellers/notes.txt",
    )
    folder = as_folder(tmp_path, dict.fromkeys(names, "a,b,c,d\ns,1,x,LU"))
    (tmp_path / "sellers/d.csv.gz").write_bytes(gzip.compress(b"a,b,c,d\ns,1,x,LU"))
    records = FolderDelivery(spark, folder).records("sellers")
    loaded = [(name, "s", None) for name in (*names[:3], "sellers/d.csv.gz")]
    assert_same_rows(
        records.select("file_name", "seller_id", "reason"),
        [*loaded, ("sellers/notes.txt", None, "not a CSV file")],
    )


def test_rejected_records_include_raw_text_and_reason(spark, deliver):
    files = {"payments/a.csv": f'{PAYMENT_HEADER}\no1,1,boleto\no2,1,,1,"12,50"'}
    actual = rejected(open_delivery(spark, deliver(files)).records("payments"))
    assert_same_rows(
        actual,
        [
            ("payments/a.csv", "not 5 fields", "o1,1,boleto"),
            ("payments/a.csv", "payment_value is no double", 'o2,1,,1,"12,50"'),
        ],
    )


def test_source_is_inferred_from_file_name_in_flat_folder(spark, tmp_path):
    files = {
        "shop_order_payments_2018.csv": f"\ufeff{PAYMENT_HEADER}\r\no1,1,boleto,1,2.5"
    }
    delivery = FolderDelivery(spark, as_folder(tmp_path, files))
    assert accepted(delivery.records("payments")).collect() == [
        (*files, "o1", 1, "boleto", 1, 2.5)
    ]
    assert delivery.arrivals().drop("landed_at").collect() == [(*files, "payments")]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_delivery(spark, str(tmp_path / "mistyped"))


def test_load_profiles_delivered_sources(spark, deliver, sample_files):
    files = {
        name: text
        for name, text in sample_files.items()
        if not name.startswith("products")
    }
    expected = []
    for source in set(SOURCES) - {"products"}:
        valid, invalid = parse(files, source)
        for index, column in enumerate(COLUMNS[f"raw_{source}"], start=1):
            values = [row[index] for row in valid]
            counts = (
                len(valid),
                len(invalid),
                values.count(None),
                len(set(values) - {None}),
            )
            expected.append((source, column, *counts))
    assert_same_rows(csv_sources_load(spark, deliver(files)), expected)


def test_reviews_load_is_idempotent(spark, sample_dir, sample_files, output_dir):
    valid, invalid = parse(sample_files, "reviews")
    csv_reviews_load(spark, sample_dir, output_dir)
    assert_same_rows(csv_reviews_load(spark, sample_dir, output_dir), valid)
    store = Store(spark, output_dir)
    assert [store.read(name).count() for name in store.names()] == [
        len(valid),
        len(invalid),
    ]


def test_monthly_sales_from_csv_with_null_and_duplicate_keys(
    spark, tmp_path, sample_files
):
    duplicate_lines = "twice,c,shipped,2015-01-31 10:00:00,,,,\n" * 2
    null_key_line = ",c,shipped,2014-01-01 10:00:00,,,,\n"
    files = sample_files | {
        "orders/odd.csv": f"header\n{duplicate_lines}{null_key_line}undated,c,shipped,,,,,",
        "payments/odd.csv": "header\ntwice,1,boleto,1,5\n,1,boleto,1,7",
    }
    totals = collections.defaultdict(lambda: [0.0, 0, 0])
    for row in parse(files, "payments")[0]:
        totals[row[1]][0] += row[5] or 0
    for row in parse(files, "order_items")[0]:
        totals[row[1]][1] += 1
    for row in parse(files, "reviews")[0]:
        totals[row[2]][2] += 1
    del totals[None]
    orders_by_month = collections.defaultdict(list)
    for _, order_id, _, status, purchased_at, *_ in parse(files, "orders")[0]:
        if status not in (None, "canceled", "unavailable"):
            orders_by_month[
                purchased_at and dt.datetime(purchased_at.year, purchased_at.month, 1)
            ].append(order_id)
    expected = [
        (
            month,
            len(set(orders) - {None}),
            *(sum(totals[o][i] for o in orders) for i in range(3)),
        )
        for month, orders in orders_by_month.items()
    ]
    assert (at("2015-01-01"), 1, 10.0, 0, 0) in expected
    assert_same_rows(warehouse_from_csv(spark, as_folder(tmp_path, files)), expected)


def expected_payment_file_stats(files):
    valid, invalid = parse(files, "payments")
    amounts = {name: [row[5] for row in valid if row[0] == name] for name in files}
    return [
        (
            name,
            len(amounts[name]),
            invalid.count(name),
            sum(filter(None, amounts[name]), 0.0),
        )
        for name in files
        if name.startswith("payments/")
    ]


def test_stream_ingest_reports_per_file_stats(spark, deliver, sample_files):
    files = sample_files | EDGE_CASE_FILES
    assert_same_rows(
        stream_file_ingest(spark, deliver(files)), expected_payment_file_stats(files)
    )


def test_stream_ingest_loads_only_new_files_on_rerun(spark, tmp_path, output_dir):
    initial_files = {"payments/a.csv": EDGE_CASE_FILES["payments/numbers.csv"]}
    new_files = {"payments/same content.csv": initial_files["payments/a.csv"]}
    stream_file_ingest(
        spark, as_folder(tmp_path / "landing", initial_files), output_dir
    )
    result = stream_file_ingest(
        spark, as_folder(tmp_path / "landing", new_files), output_dir
    )
    assert_same_rows(result, expected_payment_file_stats(initial_files | new_files))
