"""Declarative data quality checks, all evaluated with one scan per table and one large shuffle.

Every check reduces to comparing a key's row count with a threshold. Nulls and unaccepted values may
not occur at all, a unique key may occur once, and a foreign key may occur only if it exists in the
parent table. Each table emits the keys for all its checks in one pass, and a single aggregation
counts them. Checks on the same parent key share its rows, with one counter each. Map-side
aggregation and the absence of joins prevent hot keys from causing skew.

When only counts are needed, keys are shuffled as 96-bit fingerprints instead of strings. The
probability of any collision among a billion keys is below 1 in 10^11.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, lit, shiftrightunsigned

from cartload.functions.hashes import fingerprint
from cartload.functions.literals import sql_literal
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import literal_frame, union_all

ERROR, WARN = "error", "warn"


class ChecksFailedError(RuntimeError):
    """Raised when at least one error-severity check finds violations."""

    def __init__(self, results: DataFrame):
        failed = results.where("status = 'fail'").collect()
        super().__init__(
            "; ".join(
                f"{row.model}.{row.column_name} {row.kind}: {row.failures}"
                for row in failed
            )
        )


@dataclass(frozen=True)
class Check:
    """A data quality expectation on a table. Create one with the factory functions below."""

    kind: str
    model: str
    columns: tuple[str, ...]
    severity: str
    applies_to: str
    """SQL predicate for the rows whose keys are counted."""
    tolerated: int = 0
    """Maximum allowed number of occurrences per key."""
    counts_rows: bool = False
    """Whether failures are counted as violating rows rather than distinct keys."""
    parent: str | None = None
    parent_column: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(f"Severity must be {ERROR} or {WARN}, not {self.severity}")

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    @property
    def tables(self) -> set[str]:
        return {self.model, self.parent or self.model}


def not_null(model: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Create one not-null check per column. Each null row counts as a failure."""
    return [
        Check(
            "not_null",
            model,
            (column,),
            severity,
            f"`{column}` IS NULL",
            counts_rows=True,
        )
        for column in columns
    ]


def unique(model: str, column: str, severity: str = ERROR) -> Check:
    """Create a uniqueness check that ignores nulls. Each duplicated value counts as a failure."""
    return Check(
        "unique", model, (column,), severity, _not_null_sql(column), tolerated=1
    )


def unique_combination(model: str, *columns: str, severity: str = ERROR) -> Check:
    """Create a uniqueness check on a composite key.

    Nulls compare as equal. Each duplicated combination counts as a failure.
    """
    return Check("unique_combination", model, columns, severity, "true", tolerated=1)


def accepted_values(
    model: str, column: str, values: Sequence[str | int], severity: str = ERROR
) -> Check:
    """Create a check that every non-null value is in ``values``.

    Each distinct invalid value counts as a failure.
    """
    is_invalid = " AND ".join(f"`{column}` != {sql_literal(value)}" for value in values)
    return Check("accepted_values", model, (column,), severity, is_invalid)


def relationship(
    model: str,
    column: str,
    parent: str,
    severity: str = ERROR,
    parent_column: str | None = None,
) -> Check:
    """Create a referential integrity check: every non-null value must exist in the parent.

    ``parent_column`` defaults to ``column``. Each orphaned row counts as a failure.
    """
    return Check(
        *("relationships", model, (column,), severity, _not_null_sql(column)),
        counts_rows=True,
        parent=parent,
        parent_column=parent_column or column,
    )


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row per check, including those that passed.

    The result has ``model``, ``column_name``, ``kind``, ``severity``, ``parent``,
    ``parent_column``, ``nb_rows`` and ``nb_keys`` (violating row and distinct key counts),
    ``failures``, and ``status`` (pass, or else warn or fail depending on the severity).
    """
    by_check = _find_violations(warehouse, checks, as_text=False).groupBy("check_id")
    totals = by_check.agg(
        F.expr("sum(nb_rows) AS nb_rows"), F.expr("count(*) AS nb_keys")
    )
    status = f"IF(failures = 0, 'pass', IF(severity = '{WARN}', 'warn', 'fail'))"
    return (
        _checks_to_frame(totals.sparkSession, checks)
        .join(totals, "check_id", "left")
        .fillna(0)
        .withColumn("failures", F.expr("IF(counts_rows, nb_rows, nb_keys)"))
        .withColumn("status", F.expr(status))
        .drop("check_id", "counts_rows")
    )


def find_offending_keys(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return each check's duplicate, invalid or orphaned values with their row counts.

    The result has ``model``, ``column_name``, ``kind``, ``key_value`` and ``nb_rows``. Composite
    keys are comma-separated, and a column's nulls are reported as a single empty-string key.
    """
    violations = _find_violations(warehouse, checks, as_text=True)
    key_value = concat_ws(
        ",", *(name for name in violations.columns if name.startswith("key_"))
    )
    # The broadcast side has one row per declared check.
    joined_df = violations.join(
        broadcast(_checks_to_frame(violations.sparkSession, checks)), "check_id"
    )
    return joined_df.select(
        "model", "column_name", "kind", key_value.alias("key_value"), "nb_rows"
    )


def count_checked_rows(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Count the non-null rows per ``model`` and ``column_name`` of the given relationships."""
    return union_all(
        warehouse[model].select(
            lit(model).alias("model"),
            lit(column).alias("column_name"),
            F.count(column).alias("nb_checked"),
        )
        for model, column in sorted(
            {(check.model, check.column_name) for check in checks}
        )
    )


def all_passed(results: DataFrame) -> bool:
    """Return True if no check failed. Warnings do not count as failures."""
    return results.where("status = 'fail'").isEmpty()


def _checks_to_frame(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    return literal_frame(
        spark,
        [
            (index, c.model, c.column_name, c.kind, c.severity)
            + (c.parent, c.parent_column, c.counts_rows)
            for index, c in enumerate(checks)
        ],
        "check_id int, model string, column_name string, kind string, severity string,"
        " parent string, parent_column string, counts_rows boolean",
    )


class _Keys(NamedTuple):
    """A key set, defined by a table, its key columns and a row filter."""

    table: str
    columns: tuple[str, ...]
    applies_to: str


def _find_violations(
    warehouse: Warehouse, checks: Sequence[Check], as_text: bool
) -> DataFrame:
    """Return the keys whose count exceeds their check's threshold, as strings or fingerprints.

    Keys are counted per key group (the ``family`` column). A group has a base key set in counter 0,
    and the foreign keys that reference it in the remaining counters.
    """
    key_groups: dict[_Keys, list[_Keys]] = {}
    rules = []
    for check in checks:
        check_keys = base_keys = _Keys(check.model, check.columns, check.applies_to)
        if check.parent:
            base_keys = _Keys(
                check.parent, (check.parent_column,), _not_null_sql(check.parent_column)
            )
        key_sets = key_groups.setdefault(base_keys, [base_keys])
        if check_keys not in key_sets:
            key_sets.append(check_keys)
        count = f"count_{key_sets.index(check_keys)}"
        predicate = f"family = {list(key_groups).index(base_keys)} AND {count} > {check.tolerated}"
        rules.append(
            (f"{predicate} AND count_0 = 0" if check.parent else predicate, count)
        )

    keys = [
        f"key_{index}" for index in range(max(len(check.columns) for check in checks))
    ]
    tables = sorted(set().union(*(check.tables for check in checks)))
    counters = range(max(map(len, key_groups.values())))
    stack_args = ", ".join(
        f"{n}, {predicate}, {count}" for n, (predicate, count) in enumerate(rules)
    )
    df = union_all(
        _keys_to_count(warehouse, table, key_groups.values(), keys) for table in tables
    )
    if not as_text:
        hashes = {
            "high": fingerprint(keys),
            "low": shiftrightunsigned(fingerprint(keys, 1), 32),
        }
        df, keys = df.withColumns(hashes), list(hashes)
    return (
        df.groupBy("family", *keys)
        .agg(*(F.expr(f"count_if(counter = {n}) AS count_{n}") for n in counters))
        .where(" OR ".join(predicate for predicate, _ in rules))
        .selectExpr(
            *keys, f"stack({len(checks)}, {stack_args}) AS (check_id, offends, nb_rows)"
        )
        .where("offends")
    )


def _keys_to_count(
    warehouse: Warehouse,
    table: str,
    key_groups: Iterable[list[_Keys]],
    keys: Sequence[str],
) -> DataFrame:
    """Return a table's keys for its own checks and for checks that reference it as a parent."""
    entries = []
    for group_id, key_sets in enumerate(key_groups):
        for counter, key_set in enumerate(key_sets):
            if key_set.table == table:
                values = [f"string(`{column}`)" for column in key_set.columns]
                values += ["string(NULL)"] * (len(keys) - len(values))
                entries.append(
                    [f"({key_set.applies_to})", str(group_id), str(counter), *values]
                )
    # Filtering first lets Parquet statistics rule out nulls without reading the column.
    filtered_df = warehouse[table].where(" OR ".join(entry[0] for entry in entries))
    stack_args = ", ".join(expr for entry in entries for expr in entry)
    columns = ", ".join(["applies", "family", "counter", *keys])
    stacked_df = filtered_df.selectExpr(
        f"stack({len(entries)}, {stack_args}) AS ({columns})"
    )
    return stacked_df.where("applies").drop("applies")


def _not_null_sql(column: str) -> str:
    return f"`{column}` IS NOT NULL"
