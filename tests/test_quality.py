import collections

import pytest

from cartload.models.warehouse import Warehouse
from cartload.operators.frames import literal_frame
from cartload.quality import checks
from cartload.quality.audits import (
    misplaced_points,
    find_payment_mismatches,
    unusual_order_volumes,
)
from cartload.quality.queries import dq_offending_keys, quality_suite
from cartload.quality.suite import ALL_CHECKS
from cartload.sql_twins import get_reference_sql
from cartload.storage.store import Store
from tests.comparison import assert_same_rows, connect
from tests.made_up import make_record, make_warehouse


@pytest.fixture
def warehouse(spark):
    rows = [
        (1, "it's"),
        (1, "it's"),
        (1, "B"),
        (2, "B"),
        (None, None),
        (None, None),
        (9, "\\"),
    ]
    return Warehouse.from_frames(
        {
            "child": literal_frame(spark, rows, "id int, code string"),
            "parent": literal_frame(spark, [(2,), (2,), (3,), (None,)], "id bigint"),
        }
    )


def test_counts_failures_for_each_check_kind(warehouse):
    suite = [
        *checks.not_null("child", "id"),
        checks.unique("child", "id"),
        checks.unique_combination("child", "id", "code"),
        checks.accepted_values("child", "code", ["it's", "b", "\\"]),
        checks.relationship("child", "id", "parent"),
    ]
    assert_same_rows(
        checks.run_checks(warehouse, suite).select(
            "kind", "failures", "nb_rows", "nb_keys"
        ),
        [
            ("not_null", 2, 2, 1),
            ("unique", 1, 3, 1),
            ("unique_combination", 2, 4, 2),
            ("accepted_values", 1, 2, 1),
            ("relationships", 4, 4, 2),
        ],
    )


def test_offending_keys_report_column_value_and_row_count(warehouse):
    suite = [
        *checks.not_null("child", "code"),
        checks.unique_combination("child", "id", "code"),
        checks.relationship("child", "id", "parent"),
    ]
    assert_same_rows(
        checks.find_offending_keys(warehouse, suite).select(
            "column_name", "key_value", "nb_rows"
        ),
        [
            ("code", "", 2),
            ("id,code", "1,it's", 2),
            ("id,code", "", 2),
            ("id", "1", 3),
            ("id", "9", 1),
        ],
    )


def test_offending_keys_reconcile_with_suite_failure_counts(spark, messy_dir):
    failures = collections.Counter()
    for row in dq_offending_keys(spark, messy_dir).collect():
        failures[row[:3]] += (
            row.nb_rows if row.kind in ("not_null", "relationships") else 1
        )
    reference_rows = (
        connect(messy_dir).execute(get_reference_sql("quality_suite")).fetchall()
    )
    assert failures == {row[:3]: row[4] for row in reference_rows if row[4]}


@pytest.mark.parametrize(("severity", "status"), [("warn", "warn"), ("error", "fail")])
def test_only_error_severity_fails_suite(warehouse, severity, status):
    results = checks.run_checks(
        warehouse, checks.not_null("child", "id", severity=severity)
    )
    assert results.first().status == status
    assert checks.all_passed(results) == (severity == "warn")


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="fatal"):
        checks.unique("child", "id", severity="fatal")


def test_suite_declares_fifty_checks():
    assert collections.Counter(check.kind for check in ALL_CHECKS) == {
        "not_null": 30,
        "unique": 7,
        "unique_combination": 4,
        "accepted_values": 3,
        "relationships": 6,
    }


def test_strict_mode_publishes_results_before_raising(spark, messy_dir, output_dir):
    with pytest.raises(
        checks.ChecksFailedError, match="stg_payments.payment_type accepted_values: 2"
    ):
        quality_suite(spark, messy_dir, output_dir, strict=True)
    assert Store(spark, output_dir).read("check_results").count() == 50


def test_payment_reconciliation_tolerates_one_cent_difference(spark):
    payments = {"a": 0.28, "b": 0.29, "c": 0.31, "d": 0.32}
    warehouse = make_warehouse(
        spark,
        raw_orders=[make_record("raw_orders", order, "c") for order in payments],
        raw_order_items=[
            make_record("raw_order_items", o, 1, "p", "s", None, 0.1, 0.2)
            for o in payments
        ],
        raw_payments=[
            make_record("raw_payments", o, 1, None, 1, value)
            for o, value in payments.items()
        ],
    )
    assert_same_rows(
        find_payment_mismatches(warehouse).select("order_id", "difference", "issue"),
        [("a", -0.02, "underpaid"), ("d", 0.02, "overpaid")],
    )


@pytest.mark.parametrize("usual", [100, 100_000])
def test_flags_doubled_and_zero_volume_days_but_not_weekend_dips(spark, usual):
    volumes = [usual * 95 // 100 if day % 7 > 4 else usual for day in range(56)]
    # The third day is also doubled, but has too little history for a baseline.
    volumes[2], volumes[30], volumes[44] = 2 * usual, 2 * usual, 0
    orders_df = literal_frame(
        spark, enumerate(volumes), "day int, volume int"
    ).selectExpr(
        "to_timestamp_ntz(DATE '2018-01-01' + day) AS order_purchased_at",
        "explode(array_repeat(1, volume))",
    )
    anomalies = unusual_order_volumes(
        Warehouse.from_frames({"stg_orders": orders_df})
    ).collect()
    assert [(str(row.day), row.nb_orders, row.usual_orders) for row in anomalies] == [
        ("2018-01-31", 2 * usual, usual),
        ("2018-02-14", 0, usual),
    ]


def test_flags_invalid_points_in_sparse_prefixes_without_false_positives(spark):
    points = [("1", 95.0, 0.0), ("2", 0.0, 0.0), ("3", 0.0, 0.0), ("3", -20.0, -45.0)]
    rows = [make_record("raw_geolocation", *point) for point in points]
    result = misplaced_points(make_warehouse(spark, raw_geolocation=rows))
    expected = [("1", "out_of_range"), ("2", "zero"), ("3", "zero")]
    assert_same_rows(result.select("zip_code_prefix", "fault"), expected)


def test_relationship_check_supports_custom_parent_column(warehouse):
    renamed_warehouse = warehouse.with_tables(
        {"parent": warehouse["parent"].toDF("number")}
    )
    suite = [
        checks.relationship("child", "id", "parent", parent_column="number"),
        checks.relationship("parent", "number", "child", parent_column="id"),
        checks.unique("parent", "number"),
    ]
    assert_same_rows(
        checks.run_checks(renamed_warehouse, suite).select("model", "kind", "failures"),
        [
            ("child", "relationships", 4),
            ("parent", "relationships", 1),
            ("parent", "unique", 1),
        ],
    )


def test_classifies_misplaced_points_by_fault(spark):
    expected_faults = {
        (0.0, 0.0): "zero",
        (-45.0, -20.0): "swapped",
        (20.0, -45.0): "wrong_sign",
        (-20.0, 315.0): "out_of_range",
        (-25.0, -45.0): "unexplained",
    }
    points = [
        *expected_faults,
        *((-20 + step / 100, -45.0) for step in range(9)),
        (None, 7.0),
    ]
    rows = [make_record("raw_geolocation", "01037", *point) for point in points]
    result = misplaced_points(make_warehouse(spark, raw_geolocation=rows)).collect()
    assert {
        (row.latitude, row.longitude): row.fault for row in result
    } == expected_faults
