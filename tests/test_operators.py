"""Tests comparing the generic operators with brute-force results on skewed data."""

import collections
import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from cartload.operators import components, pairs
from cartload.operators.frames import literal_frame
from cartload.operators.ordered import collapse_runs, exact_medians, running_totals
from cartload.operators.profile import profile_columns
from cartload.operators.ranking import descending_order, top_n, top_n_per_group
from cartload.operators.skew import find_hot_keys, skew_join
from cartload.storage.scratch import materialize
from tests.comparison import assert_same_rows


def skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", None, f"key{rng.randrange(400)}"])
        for _ in range(count)
    ]


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def written_sizes(monkeypatch):
    """Record row counts of the intermediate tables materialized by the graph and pair operators."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (components, pairs):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


class TestSkewJoin:
    @pytest.fixture
    def rows(self, spark):
        keys = skewed_keys(random.Random(1), 4000)
        return literal_frame(spark, enumerate(keys), "id int, key string")

    @pytest.fixture
    def table(self, spark):
        keys = ["hot", "hot", None, *(f"key{index}" for index in range(0, 400, 2))]
        return literal_frame(spark, enumerate(keys), "value int, key string")

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_unsalted_join(self, at_scale, rows, table, how):
        salted_df = skew_join(rows, table, "key", spread_by=["id"], how=how)
        assert_same_rows(salted_df, rows.join(table, "key", how))

    def test_distributes_hot_and_null_keys_across_partitions(
        self, at_scale, rows, table
    ):
        assert largest_task_share(rows.join(table, "key", "left")) > 0.5
        assert (
            largest_task_share(
                skew_join(rows, table, "key", spread_by=["id"], how="left")
            )
            < 0.25
        )

    def test_salts_duplicate_rows_by_input_partition(self, spark, at_scale, table):
        duplicates_df = spark.range(4000, numPartitions=40).selectExpr(
            "IF(id < 9, 'key0', 'hot') AS key"
        )
        joined_df = skew_join(duplicates_df, table, "key", how="left_semi")
        assert joined_df.count() == 4000
        assert largest_task_share(joined_df) < 0.3

    def test_finds_only_hot_keys(self, at_scale, rows):
        hot_keys = find_hot_keys(rows, ["key"])
        assert_same_rows(
            rows.where(hot_keys.is_hot()).select("key").distinct(), [("hot",), (None,)]
        )
        assert not find_hot_keys(rows, ["id"])

    def test_rejects_full_outer_join(self, rows, table):
        with pytest.raises(ValueError, match="full"):
            skew_join(rows, table, "key", spread_by=["id"], how="full")


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_totals(spark, at_scale, group_by):
    rng = random.Random(2)
    rows = [
        (key, index, rng.randrange(-5, 9))
        for index, key in enumerate(skewed_keys(rng, 900))
    ]
    groups = collections.defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if group_by else "all"].append(row)
    expected = [
        (*row, running_sum, sum(member[2] for member in members))
        for members in groups.values()
        for row, running_sum in zip(
            members, itertools.accumulate(m[2] for m in members), strict=True
        )
    ]
    amounts_df = literal_frame(spark, rows, "key string, place int, amount int")
    result = running_totals(
        amounts_df, group_by, [desc("place")], {"sum": col("amount")}
    )
    assert_same_rows(result, expected)


def test_running_totals_distribute_large_group_across_partitions(spark, at_scale):
    result = running_totals(spark.range(80_000), [], ["id"], {"rows": lit(1)})
    assert largest_task_share(result.where("running_rows = id + 1")) < 0.2


def test_exact_medians(spark, at_scale):
    rng = random.Random(3)
    rows = [
        (key, rng.random(), rng.choice([None, 0.0, 0.0, 1.0]))
        for key in skewed_keys(rng, 901)
    ]

    def median(key, column):
        values = [
            row[column] for row in rows if row[0] == key and row[column] is not None
        ]
        return statistics.median(values) if values else None

    points_df = literal_frame(spark, rows, "key string, x double, y double")
    expected = [
        (key, median(key, 1), median(key, 2)) for key in {row[0] for row in rows}
    ]
    assert_same_rows(exact_medians(points_df, "key", ["x", "y"]), expected)


@pytest.mark.parametrize("change_chance", [0.0, 0.01, 0.9])
def test_collapse_runs_within_and_across_partitions(spark, at_scale, change_chance):
    rng, state, events = random.Random(4), None, []
    for index, key in enumerate(skewed_keys(rng, 900)):
        state = rng.choice(["a", "b", None]) if rng.random() < change_chance else state
        events.append((key, index // 200, index, state))
    expected = []
    for key in {row[0] for row in events}:
        key_events = (row for row in events if row[0] == key)
        runs = [
            list(run)
            for _, run in itertools.groupby(key_events, key=lambda row: row[3])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(
            zip(runs, end_times, strict=True), start=1
        ):
            expected.append((key, run_number, run[0][3], run[0][1], end_time, len(run)))
    rng.shuffle(events)
    events_df = literal_frame(
        spark, events, "key string, time int, id int, state string"
    )
    assert_same_rows(collapse_runs(events_df, "key", "time", "id", ["state"]), expected)


class TestConnectedComponents:
    @staticmethod
    def groups(spark, edges):
        labels_df = components.connected_components(
            literal_frame(spark, edges, "left int, right int")
        )
        nodes_by_component = collections.defaultdict(set)
        for row in labels_df.collect():
            nodes_by_component[row.component].add(row.node)
        return sorted(map(sorted, nodes_by_component.values()))

    def test_matches_brute_force_set_merging(self, spark, at_scale):
        rng = random.Random(5)
        edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(120)]
        edges += [(7, leaf) for leaf in range(500, 600)] + [(999, 999)]
        expected = []
        for nodes in (set(edge) for edge in edges if edge[0] != edge[1]):
            overlapping = [group for group in expected if group & nodes]
            expected = [group for group in expected if not group & nodes] + [
                nodes.union(*overlapping)
            ]
        assert self.groups(spark, edges) == sorted(map(sorted, expected))

    def test_long_ascending_chain_converges_in_few_iterations(
        self, spark, written_sizes
    ):
        chain = list(itertools.pairwise(range(2000)))
        assert self.groups(spark, chain) == [list(range(2000))]
        assert len(written_sizes) < 2 * 16

    def test_star_graph_converges_in_few_iterations(self, spark, written_sizes):
        assert self.groups(spark, [(2500, leaf) for leaf in range(5000)]) == [
            list(range(5000))
        ]
        assert len(written_sizes) < 2 * 4


class TestCooccurringPairs:
    @pytest.mark.parametrize("block_size", [3, 1000])
    def test_matches_brute_force_pair_counts(self, spark, at_scale, block_size):
        rng = random.Random(6)
        sizes = [60, 60, 45, *(rng.randint(1, 5) for _ in range(150))]
        baskets = [
            sorted({*rng.sample(range(80), size), rng.randrange(2)}) for size in sizes
        ]
        counts = collections.Counter(
            pair for basket in baskets for pair in itertools.permutations(basket, 2)
        )
        rows = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        basket_items_df = literal_frame(spark, rows, "basket int, item int")
        pairs_df = pairs.find_cooccurring_pairs(basket_items_df, block_size)
        assert_same_rows(
            pairs_df, [(*pair, count) for pair, count in counts.items() if count > 1]
        )

    def test_large_basket_is_not_exploded_into_all_pairs(self, spark, written_sizes):
        rows = [(0, item) for item in range(50_000)] + [(1, 3), (1, 4), (2, 4), (2, -1)]
        pairs_df = pairs.find_cooccurring_pairs(
            literal_frame(spark, rows, "basket int, item int")
        )
        assert_same_rows(pairs_df, [(3, 4, 2), (4, 3, 2)])
        nb_basket_items, nb_candidates = written_sizes
        assert (nb_basket_items, nb_candidates) == (len(rows), 1)


def test_top_n_breaks_ties_by_key_with_nulls_last(spark):
    df = literal_frame(
        spark, [(None, 2), ("b", 2), ("a", 2), ("c", 3)], "key string, n int"
    )
    order_by = descending_order("n", "key")
    assert top_n(df, 3, order_by).collect() == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]
    assert_same_rows(top_n_per_group(df, "n", 1, order_by), [("a", 2, 1), ("c", 3, 1)])


def test_profile_distinguishes_empty_string_from_null_and_equates_signed_zeros(spark):
    df = literal_frame(
        spark, [("", 0.0), (None, -0.0), ("", None)], "text string, number double"
    )
    expected = [("t", "text", 3, 1, 1), ("t", "number", 3, 1, 1)]
    assert_same_rows(profile_columns({"t": df}), expected)
