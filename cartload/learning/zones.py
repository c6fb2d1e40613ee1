"""Delivery zones: k-means clusters of the GPS points, using Euclidean distance in degrees.

Most iterations run on grid cells weighted by point count, so their cost doesn't grow with the
data. The resulting centres are then refined in a few passes over all the points.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, desc, expr, floor

from cartload.functions.geo import is_valid_coordinate
from cartload.models.staging import rename_geolocation
from cartload.sources.exports import read_export
from cartload.storage.scratch import materialize

NB_ZONES = 20
CELL_DEGREES = 0.1
TOLERANCE_DEGREES = 0.04

Centre = tuple[float, float]


def assign_zones(geolocation: DataFrame, nb_zones: int = NB_ZONES) -> DataFrame:
    """Return each distinct valid point with the ``zone_id`` and coordinates of its nearest centre.

    No zone is empty, and each centre lies within the tolerance of the mean of its points. There
    are fewer than ``nb_zones`` zones only if there are fewer points than that.
    """
    valid_df = geolocation.where(is_valid_coordinate())
    points = materialize(valid_df.select("latitude", "longitude").distinct())
    first_points = points.take(nb_zones + 1)
    if len(first_points) <= nb_zones:
        centres = sorted(map(tuple, first_points)) or [(0.0, 0.0)]
    else:
        centres = _refine_centres(
            points, _init_centres_from_grid(points, nb_zones), nb_zones
        )
    return _assign_nearest_centre(points, centres).drop("distance")


def delivery_zones(
    spark: SparkSession, source_dir: str, nb_zones: int = NB_ZONES
) -> DataFrame:
    """Cluster the exported GPS points into compact zones for regional delivery planning."""
    geolocation = rename_geolocation(read_export(spark, source_dir, "raw_geolocation"))
    return assign_zones(geolocation, nb_zones)


def _init_centres_from_grid(points: DataFrame, nb_zones: int) -> list[Centre]:
    grid_keys = (floor(col(axis) / CELL_DEGREES) for axis in points.columns)
    mean = array_to_vector(array(avg("latitude"), avg("longitude")))
    cells = points.groupBy(*grid_keys).agg(
        mean.alias("features"), count("*").alias("points")
    )
    cells = materialize(cells.select("features", "points"))
    if len(first_cells := cells.take(nb_zones + 1)) <= nb_zones:
        return sorted(tuple(cell.features.toArray().tolist()) for cell in first_cells)
    kmeans = KMeans(
        k=nb_zones, weightCol="points", tol=TOLERANCE_DEGREES, maxIter=100, seed=0
    )
    return [tuple(centre.tolist()) for centre in kmeans.fit(cells).clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[Centre], nb_zones: int
) -> list[Centre]:
    """Run Lloyd's algorithm. It terminates because each pass lowers the total squared distance."""
    while True:
        assigned = _assign_nearest_centre(points, centres)
        zones = assigned.groupBy("zone_id").agg(avg("latitude"), avg("longitude"))
        means = [zone[1:] for zone in sorted(zones.collect())]
        if len(means) < nb_zones:
            farthest_points = assigned.orderBy(desc("distance")).take(
                nb_zones - len(means)
            )
            centres = means + [
                (point.latitude, point.longitude) for point in farthest_points
            ]
        elif max(map(math.dist, centres, means)) > TOLERANCE_DEGREES:
            centres = means
        else:
            return centres


def _assign_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    candidates = [
        f"struct(pow(latitude - {lat}D, 2) + pow(longitude - {lng}D, 2) AS distance,"
        f" {zone_id} AS zone_id, {lat}D AS zone_latitude, {lng}D AS zone_longitude)"
        for zone_id, (lat, lng) in enumerate(centres)
    ]
    nearest = points.withColumn(
        "nearest", expr(f"array_min(array({', '.join(candidates)}))")
    )
    return nearest.select("latitude", "longitude", "nearest.*")
