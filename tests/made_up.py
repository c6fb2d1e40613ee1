"""Synthetic source tables for the tests. None of the data is real."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartload.models.warehouse import Warehouse
from cartload.sources.schemas import COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = dt.datetime.fromisoformat


def arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow source table from partial rows, filling missing columns with nulls."""
    assert all(set(row) <= set(COLUMNS[table]) for row in rows)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_source_frame(
    spark: SparkSession, table: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table, rows), ", ".join(map(" ".join, COLUMNS[table].items()))
    )


def make_warehouse(spark: SparkSession, **tables: Sequence[dict]) -> Warehouse:
    """Build a warehouse from the given source rows; omitted source tables are empty."""
    return Warehouse(
        COLUMNS, lambda table: make_source_frame(spark, table, tables.get(table, []))
    )


def write_exports(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table as a Parquet export; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def make_record(table: str, *values: object) -> dict:
    """Build a record by mapping values to the table's leading columns, in schema order."""
    return dict(zip(COLUMNS[table], values, strict=False))


def clean_marketplace() -> dict[str, list[dict]]:
    """Return source rows for one complete order that passes every data quality check."""
    purchased_at = at("2017-03-01 10:00")
    delivered_at = at("2017-03-05 12:00")
    due_at = at("2017-03-10")
    timestamps = (purchased_at, purchased_at, purchased_at, delivered_at, due_at)
    return {
        "raw_orders": [make_record("raw_orders", "o1", "c1", "delivered", *timestamps)],
        "raw_customers": [
            make_record("raw_customers", "c1", "u1", "01037", "alfa", "LU")
        ],
        "raw_order_items": [
            make_record(
                "raw_order_items", "o1", 1, "p1", "s1", delivered_at, 90.0, 10.0
            )
        ],
        "raw_payments": [make_record("raw_payments", "o1", 1, "boleto", 1, 100.0)],
        "raw_reviews": [
            make_record("raw_reviews", "r1", "o1", 5, None, "bom", delivered_at, due_at)
        ],
        "raw_products": [
            make_record("raw_products", "p1", "vasos", 10, 100, 1, 500, 10, 10, 10)
        ],
        "raw_sellers": [make_record("raw_sellers", "s1", "01037", "alfa", "LU")],
        "raw_geolocation": [
            make_record("raw_geolocation", "01037", -20.0, -45.0, "alfa", "LU")
        ],
        "raw_translation": [make_record("raw_translation", "vasos", "vases")],
    }


def messy_marketplace(seed: int = 7) -> dict[str, list[dict]]:
    """Generate source rows with nulls, ties, orphans, duplicates and skew (a third on one key)."""
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = {table: [] for table in COLUMNS}

    def add_row(table: str, *values: object, duplicate_rate: float = 0.0) -> None:
        tables[table] += [make_record(table, *values)] * (
            2 if rng.random() < duplicate_rate else 1
        )

    def pick_or_null(*choices: object) -> object:
        return None if rng.random() < 0.07 else rng.choice(choices)

    def pick_skewed_key(prefix: str, n_keys: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(n_keys):04d}"

    def pick_time(start: dt.datetime, *hour_offsets: int) -> object:
        return pick_or_null(
            *(start + dt.timedelta(hours=offset) for offset in hour_offsets)
        )

    cities = ("São Brás", "SAO BRAS", "sa\u0303o  bra\u0301s, LU", " são\tbrás ")
    cities += ("Zeta", "zeta", "")
    states = ("LU", "LU", "KE", "VK", "lu")
    statuses = ("delivered",) * 8 + (
        "canceled",
        "unavailable",
        "shipped",
        "DELIVERED",
        "lost",
    )
    amounts = (10.0, 10.0, 20.5, 0.1, 0.2, 0.0, -5.25, 1234.56)
    categories = ("vasos", "redes", "ímãs", "sem_nome", "sem_linha", "cabos")
    base_times = [
        at(timestamp)
        for timestamp in (
            *("2016-12-31 23:59:59", "2017-01-01 00:00:00", "2017-02-28 23:59:00"),
            *("2017-10-14 00:30:00", "2017-10-15 00:30:00", "2018-02-17 23:30:00"),
            *("2018-05-01 00:00:00", "2018-08-31 23:59:59", "2018-09-01 00:00:00"),
        )
    ]

    def make_address() -> tuple:
        return (
            pick_or_null(pick_skewed_key("0", 14)),
            pick_or_null(*cities),
            pick_or_null(*states),
        )

    def make_order_lifecycle(purchased_at: dt.datetime) -> tuple:
        timestamps = (
            pick_time(purchased_at, -1, 0, 30),
            pick_time(purchased_at, 24, 100),
            pick_time(purchased_at, -30, 1, 96, 900),
        )
        return (
            pick_or_null(*statuses),
            pick_or_null(purchased_at),
            *timestamps,
            pick_time(purchased_at, -48, 96, 240, 700),
        )

    for category, english_name in zip(
        categories, ("LED_vases", "nets", "nets", None), strict=False
    ):
        add_row("raw_translation", category, english_name)
    add_row("category_labels", "nets", "Filets d'été")
    for index in range(60):
        sizes = (pick_or_null(0, 5, 40) for _ in range(7))
        add_row(
            "raw_products", f"product{index:04d}", pick_or_null(*categories), *sizes
        )
    for index in range(16):
        add_row("raw_sellers", f"seller{index:04d}", *make_address())
    for _ in range(900):
        zip_prefix, city, state = make_address()
        lat_offset = int(zip_prefix or 0) ** 2 / 7
        latitude = pick_or_null(
            0.0, 95.0, *(lat_offset - 20 + rng.randrange(99) / 64 for _ in range(6))
        )
        coordinates = (latitude, pick_or_null(-45.0, -45.5, -44.25, 180.0, -181.0))
        add_row(
            "raw_geolocation", zip_prefix, *coordinates, city, state, duplicate_rate=0.3
        )
    for index in range(900):
        address = ("00000", "Zeta", "LU") if rng.random() < 0.7 else make_address()
        add_row(
            "raw_customers",
            f"customer{index:04d}",
            pick_skewed_key("person", 700),
            *address,
        )
        customer_id = f"customer{index + 5 if rng.random() < 0.9 else 0:04d}"
        add_row(
            "raw_orders",
            f"order{index:04d}",
            customer_id,
            *make_order_lifecycle(base_times[index % len(base_times)]),
        )
    for line in range(2400):
        foreign_keys = (
            pick_skewed_key("product", 50) if line % 40 else "unlisted",
            pick_skewed_key("seller", 18),
        )
        details = (
            pick_time(rng.choice(base_times), 48),
            pick_or_null(*amounts),
            pick_or_null(*amounts),
        )
        add_row(
            "raw_order_items",
            pick_skewed_key("order", 920),
            line,
            *foreign_keys,
            *details,
        )
    for line in range(1200):
        payment_type = pick_or_null(
            "credit_card", "voucher", "Voucher", "not_defined", ""
        )
        details = (payment_type, pick_or_null(0, 1, 3), pick_or_null(*amounts))
        add_row(
            "raw_payments",
            pick_skewed_key("order", 940),
            line,
            *details,
            duplicate_rate=0.1,
        )
    review_keys = {
        (pick_skewed_key("review", 4000), pick_skewed_key("order", 920))
        for _ in range(500)
    }
    for review_id, order_id in sorted(review_keys):
        purchased_at = base_times[int(order_id[-4:]) % len(base_times)]
        comment = (
            pick_or_null("Ótimo", ""),
            pick_or_null("não chegou", "muito BOM 🙂", " \n", ""),
        )
        timestamps = (
            pick_or_null(purchased_at),
            pick_time(purchased_at, 1, 96, 96 + 336, 96 + 337),
        )
        score = pick_or_null(0, 1, 2, 4, 5, 10)
        add_row(
            "raw_reviews",
            review_id,
            order_id,
            score,
            *comment,
            *timestamps,
            duplicate_rate=0.1,
        )
    for update_id in rng.sample(range(700), 700):
        order_id = (
            pick_skewed_key("order", 150) if update_id % 9 else f"new{update_id % 40}"
        )
        row = (order_id, "customer0007", *make_order_lifecycle(rng.choice(base_times)))
        if update_id % 25 == 0:
            row = tuple(tables["raw_orders"][update_id].values())
        changed_at = rng.choice(base_times)
        loaded_at = changed_at + dt.timedelta(hours=rng.choice((0, 24, 25, 9000)))
        add_row(
            "order_updates", update_id, *row, changed_at, loaded_at, duplicate_rate=0.1
        )
    for index, landed_date in enumerate(
        ("2018-12-31", "2018-12-25", "2018-12-24", "2019-01-02")
    ):
        source = ("orders", "payments", "sellers", "reviews")[index]
        add_row(
            "source_files", f"{source}/{index}.csv", source, at(landed_date), "header\n"
        )
    return tables
