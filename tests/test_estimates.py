"""Test approximate aggregations against exact results."""

import math

import pytest
from pyspark.sql.functions import expr

from cartload.analyses import estimates, queries
from cartload.storage.store import Store
from tests.comparison import connect


@pytest.fixture(params=["sample_dir", "messy_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_tolerance(spark, source_dir, output_dir):
    exact = connect(source_dir).execute(
        """SELECT customer_state, date_trunc('month', order_purchase_timestamp)::TIMESTAMP,
            count(*), count(DISTINCT customer_unique_id)
        FROM raw_orders JOIN raw_customers USING (customer_id)
        WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        GROUP BY CUBE (1, 2)"""
    )
    expected = {
        (state, month): (nb_orders, pytest.approx(nb_customers, rel=0.05, abs=3))
        for state, month, nb_orders, nb_customers in exact.fetchall()
    }
    actual = queries.approx_distinct_customers(spark, source_dir, output_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
    assert Store(spark, output_dir).read("customer_sketches").count() == sum(
        map(all, expected)
    )


def test_approx_delivery_quantiles_within_tolerance(spark, source_dir):
    exact = connect(source_dir).execute(
        """SELECT customer_state, list(days ORDER BY days)
        FROM raw_orders LEFT JOIN raw_customers USING (customer_id),
            (SELECT epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days)
        WHERE order_status = 'delivered' AND days IS NOT NULL GROUP BY 1"""
    )
    durations = dict(exact.fetchall())
    actual = queries.approx_delivery_quantiles(spark, source_dir).collect()
    assert {row[0]: row.nb_orders for row in actual} == {
        s: len(d) for s, d in durations.items()
    }
    for row in actual:
        days = durations[row.customer_state]
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(days)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(days)) + 1, len(days))
            assert days[min_rank - 1] <= row[name] <= days[max_rank - 1]


def test_approx_heavy_hitters_within_tolerance(spark, source_dir):
    actual = queries.approx_heavy_keys(spark, source_dir).collect()
    for key_kind, (table, column) in estimates.KEY_COLUMNS.items():
        count_sql = (
            f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1"
        )
        exact = dict(connect(source_dir).execute(count_sql).fetchall())
        total = sum(exact.values())
        heavy_hitters = {
            row.key_value: row for row in actual if row.key_kind == key_kind
        }
        assert {key for key, count in exact.items() if count >= total / 100} <= set(
            heavy_hitters
        )
        for key, row in heavy_hitters.items():
            assert exact[key] >= total / 200
            assert row[2:] == (
                pytest.approx(exact[key], abs=max(1, total / 400)),
                total,
            )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 3)
    key_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(1_000_000, numPartitions=8).select(expr(key_expr).alias("key"))
    actual = estimates.estimate_frequent_values(
        df, "key", estimates.HEAVY_HITTER_MIN_SHARE
    ).collect()
    assert actual == [("heavy", pytest.approx(10_000, abs=1000), 1_000_000)]
