"""Item co-occurrence in baskets via prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cartload.operators.codes import with_surrogate_key
from cartload.operators.skew import skew_join, repartition_for_fanout
from cartload.storage.scratch import materialize

BLOCK_SIZE = 1000


def find_cooccurring_pairs(
    basket_items_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the exact set of item pairs that co-occur in at least two baskets.

    ``basket_items_df`` must have distinct (``basket``, ``item``) rows and is scanned several
    times. Returns ``item``, ``other_item`` and ``nb_baskets``, with every pair in both directions.

    To avoid generating all pairs, baskets are ordered by size and each item's largest basket is
    excluded from its prefix. Two items that share two baskets are still paired in the smaller
    one, while a very large basket is excluded for all its items and yields no candidates. The
    only shared basket a candidate's count can miss is the smaller of the two excluded baskets,
    which is verified with a single lookup.
    """
    basket_sizes_df = (
        basket_items_df.groupBy("basket")
        .agg(count("*").alias("size"))
        .where("size > 1")
    )
    # Every candidate references a basket, and a numeric surrogate key is much smaller than an id.
    keyed_df = skew_join(
        basket_items_df,
        with_surrogate_key(basket_sizes_df),
        "basket",
        spread_by=["item"],
    )
    encoded_df = materialize(keyed_df.selectExpr("number AS basket", "item", "size"))
    largest_basket_df = encoded_df.groupBy("item").agg(
        expr("max(struct(size, basket)) AS set_aside")
    )
    prefix_df = skew_join(
        encoded_df, largest_basket_df, "item", spread_by=["basket"]
    ).where("basket != set_aside.basket")

    item_count = count("*").alias("n")
    [estimated_pairs] = (
        prefix_df.groupBy("basket")
        .agg(item_count)
        .selectExpr("sum(n * n) div 2")
        .first()
    )
    candidates_df = materialize(
        _generate_basket_pairs(prefix_df, block_size, estimated_pairs or 0)
        .groupBy(
            "item",
            "other_item",
            expr("least(set_aside, other_set_aside).basket AS open_basket"),
            expr("IF(set_aside < other_set_aside, other_item, item) AS open_item"),
        )
        .agg(count("*").alias("nb_meetings"))
    )
    membership_df = encoded_df.selectExpr(
        "basket AS open_basket", "item AS open_item", "1 AS missed"
    )
    verified_df = skew_join(
        candidates_df,
        # Force a sort-merge join: numeric keys are far larger in memory than on disk, so the
        # file size could wrongly trigger a broadcast.
        membership_df.hint("merge"),
        ["open_basket", "open_item"],
        spread_by=["item", "other_item"],
        how="left",
    )
    pair_counts_df = verified_df.withColumn(
        "nb_baskets", expr("nb_meetings + zeroifnull(missed)")
    )
    return pair_counts_df.where("nb_baskets >= 2").selectExpr(
        "stack(2, item, other_item, other_item, item) AS (item, other_item)",
        "nb_baskets",
    )


def _generate_basket_pairs(
    prefix_df: DataFrame, block_size: int, estimated_pairs: int
) -> DataFrame:
    """Self-join each basket's items in square blocks, so a large basket spans many tasks."""
    nb_blocks_expr = f"ceil(size / {block_size})"
    item_block_expr = f"pmod(xxhash64(item), {nb_blocks_expr})"
    all_blocks_expr = f"explode(sequence(0, {nb_blocks_expr} - 1))"
    left_df = prefix_df.selectExpr(
        "basket",
        "item",
        "set_aside",
        f"{item_block_expr} AS block",
        f"{all_blocks_expr} AS other_block",
    )
    right_df = prefix_df.selectExpr(
        "basket",
        "item AS other_item",
        "set_aside AS other_set_aside",
        f"{all_blocks_expr} AS block",
        f"{item_block_expr} AS other_block",
    )
    join_keys = ["basket", "block", "other_block"]
    left_df, right_df = (
        repartition_for_fanout(df, join_keys, estimated_pairs)
        for df in (left_df, right_df)
    )
    return left_df.join(right_df.hint("merge"), join_keys).where("item < other_item")
