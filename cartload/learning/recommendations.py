"""Item-to-item product recommendations.

Each product gets a list of similar items (a ``shelf`` in column and table names): the products its
buyers are most likely to also buy. Scores use exact co-purchase counts over each person's full
purchase history, for pairs with at least two buyers in common. Most people buy only once, so the
counts are sparse. They are smoothed with a prior that blends popularity within the product's
category with popularity across the catalogue.

Each person is recommended the top-scoring items similar to their purchases, excluding products they
have already bought. If too few remain, the list is padded with best sellers they haven't bought.

Candidates far outnumber purchases, so the jobs encode product ids as integers and shuffle each
similar-items list as a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    transform,
    when,
)

from cartload.functions.times import timestamp_ntz_literal
from cartload.learning.quality import TRAIN_CUTOFF_DATE
from cartload.models.orders import is_sale, with_customer, with_details
from cartload.models.warehouse import Warehouse
from cartload.operators.codes import IdEncoder
from cartload.operators.lists import explode_and_reduce
from cartload.operators.ordered import running_totals
from cartload.operators.pairs import find_cooccurring_pairs
from cartload.operators.ranking import descending_order, top_n_per_group
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

NB_RECOMMENDATIONS = 5
# Similar items kept per product, as a multiple of the number of recommendations requested.
SIMILAR_ITEMS_DEPTH = 4
# Number of best sellers sent to every task as a single array. Few people need more.
LEADING_PLACES = 100
MEMBER_TRAIN_CUTOFF_DATE = dt.date(2018, 11, 1)
# The prior's pseudo-count in buyers, and the weight of category popularity within the prior.
PRIOR_BUYERS = 20
CATEGORY_WEIGHT = 0.1
OFFER_COLUMNS = ("offer", "offer_buyers", "offer_category")


def get_purchases(warehouse: Warehouse) -> DataFrame:
    """The ``person``, ``product`` and ``order_purchased_at`` of every catalogue unit sold."""
    sales = with_customer(
        warehouse["stg_orders"].where(is_sale()), warehouse["stg_customers"]
    )
    items = warehouse["stg_order_items"]
    catalogue_items = with_details(
        items, warehouse["stg_products"], "product_id", "left_semi"
    )
    return with_details(catalogue_items, sales, "order_id", keys_like=items).selectExpr(
        "customer_unique_id AS person", "product_id AS product", "order_purchased_at"
    )


def member_purchases(warehouse: Warehouse) -> DataFrame:
    """Return loyalty-club purchases of catalogue products, in the ``get_purchases`` schema."""
    purchases = warehouse["member_purchases"].where("customer_unique_id IS NOT NULL")
    products = warehouse["stg_products"]
    catalogue_purchases = skew_join(
        purchases, products, "product_id", spread_by=["purchase_id"], how="left_semi"
    )
    return catalogue_purchases.selectExpr(
        "customer_unique_id AS person",
        "product_id AS product",
        "purchased_at AS order_purchased_at",
    )


def build_interactions(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases to one row per ``person`` and ``product``."""
    return materialize(purchases.select("person", "product").distinct())


def build_similar_items(
    interactions: DataFrame, products: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` similar items (``offer``, ``score``, ``rank``) per sold ``product``.

    ``interactions`` comes from ``build_interactions``. The result is exact without scoring every
    pair, because only co-purchased products and best sellers can rank at the top.
    """
    categories = products.selectExpr(
        "product_id AS product", "product_category_name AS category"
    )
    product_stats = materialize(_count_buyers(interactions).join(categories, "product"))
    nb_products, total_buyers = product_stats.agg(count("*"), F.sum("buyers")).first()
    category_totals = product_stats.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    product_stats = materialize(_join_on_category(product_stats, category_totals))
    baskets = interactions.selectExpr("person AS basket", "product AS item")
    pairs = materialize(
        find_cooccurring_pairs(baskets).toDF("product", "offer", "together")
    )

    def score_candidate(candidate: Column) -> Column:
        is_same_category = candidate.category == col("category")
        category_share = when(
            is_same_category, candidate.buyers / col("category_buyers")
        ).otherwise(0)
        catalogue_share = candidate.buyers / lit(total_buyers)
        prior = (
            CATEGORY_WEIGHT * category_share + (1 - CATEGORY_WEIGHT) * catalogue_share
        )
        return (candidate.together + PRIOR_BUYERS * prior) / (
            col("buyers") + PRIOR_BUYERS
        )

    def select_top_n(exploded: DataFrame) -> DataFrame:
        by_pair = exploded.where("offer != product").groupBy("product", "offer")
        scored = by_pair.agg(F.max("score").alias("score"))
        return top_n_per_group(
            scored, "product", size, descending_order("score", "offer")
        )

    candidates = _popular_candidates(product_stats, size + 1).unionByName(
        _co_purchase_candidates(product_stats, pairs)
    )
    candidate_lists = candidates.select(
        "product",
        col("offers.product").alias("offer"),
        transform("offers", score_candidate).alias("score"),
    )
    nb_candidates = nb_products * 2 * (size + 1) + pairs.count()
    return explode_and_reduce(
        candidate_lists, "product", select_top_n, nb_candidates, keys_like=pairs
    )


def recommend(
    persons: DataFrame,
    interactions: DataFrame,
    similar_items: DataFrame,
    popularity: DataFrame,
    nb_offers: int = NB_RECOMMENDATIONS,
) -> DataFrame:
    """Return each person's top recommendations as ``person``, ``offer``, ``score`` and ``rank``.

    ``interactions`` holds the purchases of ``persons``, and ``popularity`` comes from
    ``rank_by_popularity``. The score is the sum of similar-item scores over a person's purchases,
    or 0 for a best-seller fallback. A person gets fewer than ``nb_offers`` only if the catalogue
    has too few products that they haven't bought.
    """
    similar_item_lists = similar_items.groupBy("product").agg(
        expr("collect_list(struct(offer, score)) AS shelf")
    )
    # Prepend each purchased product to its list, flagged `is_owned`, to drop it after aggregating.
    similar_candidates = skew_join(
        interactions, similar_item_lists, "product", spread_by=["person"], how="left"
    ).selectExpr(
        "person",
        "concat(array(product), coalesce(shelf.offer, array())) AS offer",
        "concat(array(NULL), shelf.score) AS score",
        "array(true) AS is_owned",
    )
    # Compare at float precision so that summation order can't affect ties.
    sort_order = [expr("float(score)").desc(), asc_nulls_last("place"), asc("offer")]

    def select_top_n(exploded: DataFrame) -> DataFrame:
        candidates = exploded.groupBy("person", "offer").agg(
            expr("zeroifnull(sum(score)) AS score"),
            expr("min(place) AS place"),
            expr("count(is_owned) > 0 AS is_owned"),
        )
        ranked = top_n_per_group(
            candidates.where("NOT is_owned"), "person", nb_offers, sort_order
        )
        return ranked.select("person", "offer", "score", "rank")

    fallback_candidates = _best_seller_candidates(
        persons, interactions, popularity, nb_offers
    )
    candidate_lists = similar_candidates.unionByName(
        fallback_candidates, allowMissingColumns=True
    )
    nb_candidates = (
        interactions.count() * (SIMILAR_ITEMS_DEPTH * nb_offers + 2)
        + persons.count() * nb_offers
    )
    return explode_and_reduce(
        candidate_lists, "person", select_top_n, nb_candidates, keys_like=interactions
    )


def rank_by_popularity(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return every catalogue product (``offer``) with its rank by buyer count (``place``)."""
    catalogue = products.selectExpr("product_id AS product").join(
        _count_buyers(interactions), "product", "left"
    )
    ranked = running_totals(
        catalogue, [], descending_order("buyers", "product"), {"n": lit(1)}
    )
    return materialize(ranked.selectExpr("product AS offer", "running_n AS place"))


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    nb_offers: int = NB_RECOMMENDATIONS,
) -> DataFrame:
    """Publish the similar items and each person's ranked recommendations, and return the latter.

    People with no catalogue purchases fall back to the best sellers.
    """
    warehouse = Warehouse.from_exports(spark, source_dir)
    purchases = get_purchases(warehouse)
    customers = warehouse["stg_customers"]
    return _publish_recommendations(
        Store(spark, output_dir), "product", warehouse, purchases, customers, nb_offers
    )


def member_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    nb_offers: int = NB_RECOMMENDATIONS,
) -> DataFrame:
    """Publish and return ranked recommendations per loyalty-club member, from club purchases."""
    warehouse = Warehouse.from_exports(spark, source_dir)
    purchases = member_purchases(warehouse)
    members = warehouse["member_purchases"]
    return _publish_recommendations(
        Store(spark, output_dir), "member", warehouse, purchases, members, nb_offers
    )


def recommendation_backtest(
    spark: SparkSession, source_dir: str, learn_before: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Backtest recommendations generated as of ``learn_before`` against later purchases.

    Returns one row. ``nb_returning`` counts existing buyers who later bought a product new to them.
    Of those, ``nb_hits`` bought a recommended product, and ``nb_best_seller_hits`` bought one from
    a baseline that recommends only best sellers they hadn't already bought.
    """
    warehouse = Warehouse.from_exports(spark, source_dir)
    return _backtest(get_purchases(warehouse), warehouse["stg_products"], learn_before)


def member_recommendation_backtest(
    spark: SparkSession,
    source_dir: str,
    learn_before: dt.date = MEMBER_TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Compute the ``recommendation_backtest`` metrics for loyalty-club purchases."""
    warehouse = Warehouse.from_exports(spark, source_dir)
    return _backtest(
        member_purchases(warehouse), warehouse["stg_products"], learn_before
    )


def _publish_recommendations(
    store: Store,
    prefix: str,
    warehouse: Warehouse,
    purchases: DataFrame,
    audience: DataFrame,
    nb_offers: int,
) -> DataFrame:
    encoder, purchases, products = _encode_product_ids(
        purchases["person", "product"], warehouse["stg_products"]
    )
    interactions = build_interactions(purchases)
    similar_items = materialize(
        build_similar_items(interactions, products, SIMILAR_ITEMS_DEPTH * nb_offers)
    )
    decoded_items = encoder.decode(
        encoder.decode(similar_items, "offer"), "product", keys_like=similar_items
    )
    store.replace(f"{prefix}_shelves", decoded_items)

    persons = materialize(
        _distinct_persons(audience.selectExpr("customer_unique_id AS person").dropna())
    )
    ranked = recommend(
        persons,
        interactions,
        similar_items,
        rank_by_popularity(interactions, products),
        nb_offers,
    )
    decoded_recommendations = encoder.decode(materialize(ranked), "offer").selectExpr(
        "person AS customer_unique_id", "rank", "offer AS product_id", "score"
    )
    recommendations = store.replace(
        f"{prefix}_recommendations", decoded_recommendations
    )
    store.publish()
    return recommendations


def _encode_product_ids(
    purchases: DataFrame, products: DataFrame
) -> tuple[IdEncoder, DataFrame, DataFrame]:
    """Encode product ids as integers; return the encoder, encoded purchases and catalogue."""
    encoder = IdEncoder.of(products, "product_id")
    catalogue = encoder.encode(
        products["product_id", "product_category_name"], "product_id"
    )
    return (
        encoder,
        encoder.encode(materialize(purchases), "product"),
        materialize(catalogue),
    )


def _backtest(
    purchases: DataFrame, products: DataFrame, learn_before: dt.date
) -> DataFrame:
    _, purchases, products = _encode_product_ids(purchases, products)
    purchases = materialize(purchases)
    is_train = col("order_purchased_at") < timestamp_ntz_literal(learn_before)
    train_df = build_interactions(purchases.where(is_train))
    new_interactions = (
        purchases.where(~is_train).select("person", "product").subtract(train_df)
    )
    test_df = materialize(new_interactions.toDF("person", "offer"))
    returning_buyers = materialize(
        _distinct_persons(test_df).join(_distinct_persons(train_df), "person")
    )
    buyer_history = materialize(
        skew_join(
            train_df, returning_buyers, "person", spread_by=["product"], how="left_semi"
        )
    )
    popularity = rank_by_popularity(train_df, products)

    def count_hits(similar_items: DataFrame) -> Column:
        recommendations = recommend(
            returning_buyers, buyer_history, similar_items, popularity
        )
        return (
            recommendations.join(test_df, ["person", "offer"])
            .agg(count_distinct("person"))
            .scalar()
        )

    similarities = materialize(
        build_similar_items(
            train_df, products, SIMILAR_ITEMS_DEPTH * NB_RECOMMENDATIONS
        )
    )
    return returning_buyers.agg(count("*").alias("nb_returning")).withColumns(
        {
            "nb_hits": count_hits(similarities),
            "nb_best_seller_hits": count_hits(similarities.where("false")),
        }
    )


def _best_seller_candidates(
    persons: DataFrame, interactions: DataFrame, popularity: DataFrame, nb_offers: int
) -> DataFrame:
    """Return enough best sellers per person to include ``nb_offers`` they haven't bought."""
    purchase_counts = persons.join(
        interactions.groupBy("person").count(), "person", "left"
    )
    limits = materialize(
        purchase_counts.selectExpr(
            "person", f"zeroifnull(count) + {nb_offers} AS reach"
        )
    )
    collect_sorted = expr("sort_array(collect_list(struct(place, offer)))")
    best_sellers = (
        popularity.where(col("place") <= LEADING_PLACES).agg(collect_sorted).scalar()
    )
    top_candidates = limits.withColumn(
        "leaders", F.slice(best_sellers, 1, expr("int(reach)"))
    )
    overflow_ranks = limits.where(col("reach") > LEADING_PLACES).selectExpr(
        "person", f"explode(sequence({LEADING_PLACES + 1}, reach)) AS place"
    )
    overflow_candidates = skew_join(
        overflow_ranks, popularity, "place", spread_by=["person"]
    )
    return top_candidates.select(
        "person", "leaders.offer", "leaders.place"
    ).unionByName(
        overflow_candidates.selectExpr(
            "person", "array(offer) AS offer", "array(place) AS place"
        )
    )


def _distinct_persons(rows: DataFrame) -> DataFrame:
    return rows.select("person").distinct()


def _count_buyers(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("product").agg(count("*").alias("buyers"))


def _popular_candidates(product_stats: DataFrame, size: int) -> DataFrame:
    """Return each sold product with the top ``size`` best sellers in its category and overall."""
    by_buyers = descending_order("buyers", "product")
    collect_candidates = expr(
        "collect_list(struct(product, buyers, category, 0L AS together))"
    )
    top_overall = (
        product_stats.orderBy(*by_buyers).limit(size).agg(collect_candidates).scalar()
    )
    top_by_category = top_n_per_group(
        product_stats, "category", size, by_buyers
    ).groupBy("category")
    candidates = concat(top_overall, coalesce("leaders", array()))
    return _join_on_category(
        product_stats, top_by_category.agg(collect_candidates.alias("leaders"))
    ).select(*product_stats.columns, candidates.alias("offers"))


def _co_purchase_candidates(product_stats: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per sold product and candidate with at least two buyers in common."""
    candidate_stats = product_stats.select("product", "buyers", "category").toDF(
        *OFFER_COLUMNS
    )
    enriched_pairs = skew_join(pairs, candidate_stats, "offer", spread_by=["product"])
    candidate_struct = "struct(offer AS product, offer_buyers AS buyers, offer_category AS category, together)"
    return skew_join(
        enriched_pairs, product_stats, "product", spread_by=["offer"], keys_like=pairs
    ).selectExpr(*product_stats.columns, f"array({candidate_struct}) AS offers")


def _join_on_category(product_stats: DataFrame, lookup: DataFrame) -> DataFrame:
    return skew_join(
        product_stats, lookup, "category", spread_by=["product"], how="left"
    )
