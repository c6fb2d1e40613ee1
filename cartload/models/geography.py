"""Geography models with one location per zip prefix, so address joins don't fan out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from cartload.functions.geo import haversine_km, is_valid_coordinate
from cartload.models.staging import rename_geolocation
from cartload.models.warehouse import Warehouse
from cartload.operators.ordered import exact_medians
from cartload.operators.skew import skew_join


def zip_locations(warehouse: Warehouse) -> DataFrame:
    """Return the median latitude and longitude of each zip prefix.

    Medians are used because outliers are common: swapped coordinates, flipped signs, or (0, 0).
    """
    points = warehouse["stg_geolocation"]
    valid_df = points.where("zip_code_prefix IS NOT NULL").where(is_valid_coordinate())
    if not warehouse.holds("stg_geolocation"):
        # Detect hot keys from the raw rows, which can be read without a shuffle.
        points = rename_geolocation(warehouse["raw_geolocation"])
    return exact_medians(
        valid_df, "zip_code_prefix", ["latitude", "longitude"], keys_like=points
    )


def dim_zip_prefixes(warehouse: Warehouse) -> DataFrame:
    """Build one row per prefix: location, most frequent city/state, customer and seller counts."""
    warehouse = warehouse.holding("stg_geolocation")
    customers = warehouse["stg_customers"]
    sellers = warehouse["stg_sellers"]
    customer_counts = customers.groupBy(
        expr("customer_zip_code_prefix AS zip_code_prefix")
    ).agg(expr("count(DISTINCT customer_unique_id) AS nb_customers"))
    seller_counts = sellers.groupBy(
        expr("seller_zip_code_prefix AS zip_code_prefix")
    ).agg(expr("count(*) AS nb_sellers"))
    prefixes = _most_frequent_city_and_state(warehouse["stg_geolocation"])
    for details in (zip_locations(warehouse), customer_counts, seller_counts):
        prefixes = prefixes.join(details, "zip_code_prefix", "left")
    return prefixes.selectExpr(
        "zip_code_prefix",
        "nb_points",
        "latitude",
        "longitude",
        "city",
        "state",
        "coalesce(nb_customers, 0) AS nb_customers",
        "coalesce(nb_sellers, 0) AS nb_sellers",
    )


def with_coordinates(
    addresses: DataFrame, locations: DataFrame, party: str
) -> DataFrame:
    """Add ``<party>_latitude`` and ``<party>_longitude`` to customer or seller rows.

    ``locations`` comes from ``zip_locations``. Both columns are null for unmatched prefixes.
    """
    join_key = f"{party}_zip_code_prefix"
    coordinates = locations.toDF(join_key, f"{party}_latitude", f"{party}_longitude")
    return skew_join(
        addresses, coordinates, join_key, spread_by=[f"{party}_id"], how="left"
    )


def shipping_distance_km() -> Column:
    """Return the haversine distance between the seller and customer coordinates."""
    return haversine_km(
        "seller_latitude", "seller_longitude", "customer_latitude", "customer_longitude"
    )


def _most_frequent_city_and_state(points: DataFrame) -> DataFrame:
    """Return each prefix's point count and most frequent city and state (smallest on ties)."""
    value_counts = (
        points.where("zip_code_prefix IS NOT NULL")
        .unpivot("zip_code_prefix", ["city", "state"], "field", "name")
        .groupBy("zip_code_prefix", "field", "name")
        .agg(count("*").alias("votes"))
    )
    mode_sql = "min_by(name, struct(-votes, name)) FILTER (WHERE field = '{0}' AND name IS NOT NULL)"
    return value_counts.groupBy("zip_code_prefix").agg(
        expr("sum(votes) FILTER (WHERE field = 'city') AS nb_points"),
        *(expr(mode_sql.format(field)).alias(field) for field in ("city", "state")),
    )
