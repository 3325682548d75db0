"""Where one more fulfilment centre would shorten deliveries most.

Orders lie in cells of a grid. For each cell, only those sites are kept that can be
nearer to some order of it than that order's centre is now: a site's distance from
any point in the cell is at least its distance from the middle less the cell's
radius. An order then meets the few sites of its cell and no others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import haversine_km, rows
from parcelspark.operators.enrich import bounded_broadcast, nearest_facility
from parcelspark.settings import EARTH_RADIUS_KM

CELL_DEGREES = 1.0


def site_savings(orders: DataFrame, sites: DataFrame, degrees: float = CELL_DEGREES) -> DataFrame:
    """(site, orders_gained, saved_km) for every site that is nearer to some order than its centre.

    ``orders`` has lat, lon and km, the distance now; ``sites`` has site, lat and lon.
    """
    radius = EARTH_RADIUS_KM * math.radians(degrees) / math.sqrt(2) * 1.001
    placed = orders.withColumns({"x": F.floor(F.col("lon") / degrees), "y": F.floor(F.col("lat") / degrees)})
    cells = placed.groupBy("x", "y").agg(F.max("km").alias("most"))
    middle = haversine_km((F.col("y") + 0.5) * degrees, (F.col("x") + 0.5) * degrees, F.col("site_lat"), F.col("site_lon"))
    near = (cells.join(bounded_broadcast(sites.select("site", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))),
                       middle - radius < F.col("most"))
            .groupBy("x", "y").agg(F.collect_list(F.struct("site", "site_lat", "site_lon")).alias("sites")))
    met = placed.join(bounded_broadcast(near), ["x", "y"]).select("lat", "lon", "km", F.explode("sites").alias("s"))
    saved = F.col("km") - haversine_km(F.col("lat"), F.col("lon"), F.col("s.site_lat"), F.col("s.site_lon"))
    return met.select(F.col("s.site").alias("site"), saved.alias("saved")).where("saved > 0").groupBy("site").agg(
        rows().alias("orders_gained"), F.sum("saved").alias("saved_km"))


def facility_placement(shipments: DataFrame, facilities: DataFrame, cities: DataFrame) -> DataFrame:
    """Every city as the site of one more centre: mean distance now and then, orders gained and km saved, ranked.

    Every row of shipments with both coordinates counts, repeats included.
    """
    points = shipments.select("destination_latitude", "destination_longitude").dropna()
    orders = nearest_facility(points, facilities).select(
        F.col("destination_latitude").alias("lat"), F.col("destination_longitude").alias("lon"), F.col("distance_km").alias("km"))
    saved = site_savings(orders, cities.withColumnRenamed("city", "site"))
    now = orders.agg(F.avg("km").alias("current_mean_km"), F.count("km").alias("n"))
    found = cities.select("city").join(saved, F.col("city") == F.col("site"), "left").crossJoin(F.broadcast(now))
    km = F.coalesce("saved_km", F.lit(0.0))
    return found.select(
        "city", "current_mean_km", (F.col("current_mean_km") - F.try_divide(km, F.col("n"))).alias("new_mean_km"),
        F.coalesce("orders_gained", F.lit(0)).cast("long").alias("orders_gained"), km.alias("saved_km"),
        F.row_number().over(Window.orderBy(km.desc(), "city")).cast("int").alias("placement_rank"))
