"""Enrichment joins: zip-code geography and nearest fulfilment centre.

Dimension tables are broadcast only after their row count is checked against
a bound; above it the join is left to the planner (a shuffle join). The
nearest-centre search runs over bounded chunks of centres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import haversine_km, rows, zero_pad5
from parcelspark.operators.metrics import with_total

# Largest dimension (rows) broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
# Largest number of centres searched in one broadcast array per row.
MAX_FACILITIES_PER_PASS = 20_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most bound + 1 rows."""
    return df.limit(bound + 1).count() <= bound


def bounded_broadcast(df: DataFrame, bound: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``bound``; otherwise unchanged."""
    return F.broadcast(df) if row_count_at_most(df, bound) else df


def zip_lookup(zip_codes: DataFrame) -> DataFrame:
    """One row per zero-padded zip: the listing with the lowest position."""
    z = zip_codes.select(zero_pad5("zip").alias("zip5"), "position", "city", "state_id").where(F.col("zip5").isNotNull())
    best = z.groupBy("zip5").agg(F.min(F.struct("position", "city", "state_id")).alias("_b"))
    return best.select("zip5", F.col("_b.city").alias("zip_city"), F.col("_b.state_id").alias("zip_state"))


def enrich_zip(shipments: DataFrame, zip_codes: DataFrame, unknown_city: str = "Unknown City",
               unknown_state: str = "XX") -> DataFrame:
    """Pad the destination zip and replace destination city and state from the zip lookup.

    Unmatched or null zips get ``unknown_city`` and ``unknown_state``. Every
    shipments row is kept, repeats included.
    """
    cols = shipments.columns
    lookup = bounded_broadcast(zip_lookup(zip_codes))
    s = shipments.withColumn("destination_zip_code", zero_pad5("destination_zip_code"))
    j = s.join(lookup, s["destination_zip_code"] == lookup["zip5"], "left")
    repl = {
        "destination_city": F.coalesce(F.col("zip_city"), F.lit(unknown_city)),
        "destination_state_code": F.coalesce(F.col("zip_state"), F.lit(unknown_state)),
    }
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in cols])


def unmapped_zip_audit(shipments: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """All shipments, those whose zip finds no listing, and their percentage."""
    keys = bounded_broadcast(zip_codes.select(zero_pad5("zip").alias("zip5")).where(F.col("zip5").isNotNull())
                             .distinct())
    s = shipments.select(zero_pad5("destination_zip_code").alias("z"))
    j = s.join(keys, s["z"] == keys["zip5"], "left")
    a = j.agg(rows().alias("total_orders"), F.count_if(F.col("zip5").isNull()).alias("unmapped_orders"))
    return a.withColumn("unmapped_pct", F.try_divide(F.col("unmapped_orders") * 100.0, F.col("total_orders")))


def _nearest_in(lat: Column, lon: Column, fcs: Column) -> Column:
    """Struct(km, position, fc_id, lat, lon) of the nearest centre in an array of centre structs."""
    cand = F.transform(fcs, lambda f: F.struct(
        haversine_km(lat, lon, f["lat"], f["lon"]).alias("km"), f["position"].cast("long").alias("position"),
        f["fc_id"].alias("fc_id"), f["lat"].alias("lat"), f["lon"].alias("lon")))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array_min(cand))


def _facility_array(facilities: DataFrame) -> DataFrame:
    return facilities.agg(F.collect_list(F.struct("position", "fc_id", "lat", "lon")).alias("_fcs"))


def nearest_facility(points: DataFrame, facilities: DataFrame, lat: str = "destination_latitude",
                     lon: str = "destination_longitude") -> DataFrame:
    """Add fc_id, fc_lat, fc_lon and distance_km of the nearest centre (ties to the lowest position).

    The centres travel to every task in broadcast arrays of bounded size, and each
    row keeps the best centre so far in place: the rows are never shuffled, and any
    number of centres takes the same path.
    """
    fac = facilities.select("position", "fc_id", "lat", "lon")
    chunks = max(1, math.ceil(fac.count() / MAX_FACILITIES_PER_PASS))
    chunk = F.pmod(F.xxhash64("fc_id", "position"), F.lit(chunks))
    out = points.withColumn("_near", F.lit(None).cast(
        "struct<km: double, position: long, fc_id: string, lat: double, lon: double>"))
    for c in range(chunks):
        best = _nearest_in(F.col(lat), F.col(lon), F.col("_fcs"))
        out = (out.crossJoin(F.broadcast(_facility_array(fac.where(chunk == c))))
               .withColumn("_near", F.least("_near", best)).drop("_fcs"))
    return (out.withColumn("fc_id", F.col("_near.fc_id")).withColumn("fc_lat", F.col("_near.lat"))
            .withColumn("fc_lon", F.col("_near.lon")).withColumn("distance_km", F.col("_near.km")).drop("_near"))


def facility_coverage(shipments: DataFrame, facilities: DataFrame, far_km: float = 500.0,
                      poor_km: float = 200.0) -> DataFrame:
    """Orders and mean km per nearest centre plus a total row (fc_id null), orders beyond ``far_km``,
    and whether the mean exceeds ``poor_km``. Every order counts."""
    pts = shipments.where(F.col("destination_latitude").isNotNull() & F.col("destination_longitude").isNotNull())
    pts = pts.select("destination_latitude", "destination_longitude")
    near = nearest_facility(pts, facilities)
    g = near.rollup("fc_id").agg(F.grouping("fc_id").alias("_g"), rows().alias("orders"),
                                 F.avg("distance_km").alias("avg_km"),
                                 F.count_if(F.col("distance_km") > far_km).alias("beyond_500"))
    g = with_total(g.where((F.col("_g") == 1) | F.col("fc_id").isNotNull()), "fc_id")
    return g.select(F.when(F.col("_g") == 0, F.col("fc_id")).alias("fc_id"), "orders", "avg_km",
                    F.coalesce("beyond_500", F.lit(0).cast("long")).alias("beyond_500"),
                    (F.col("avg_km") > poor_km).alias("poorly_covered"))


def bucket_starts(start: Column, end: Column, unit: str = "day") -> Column:
    """Every ``unit`` bucket (as its first instant) that the closed interval [start, end] overlaps."""
    return F.sequence(F.date_trunc(unit, start), F.date_trunc(unit, end), F.expr(f"INTERVAL 1 {unit.upper()}"))


def interval_max(points: DataFrame, intervals: DataFrame, point_key: Column, point_ts: str, interval_key: Column,
                 start: Column, end: Column, value: Column, out: str, unit: str = "day") -> DataFrame:
    """For each point row: the largest ``value`` among intervals with an equal key that contain the point's
    time (start <= ts <= end), as column ``out`` (null when none contains it).

    Overlapping intervals of one key and value are first merged within each time
    bucket. A bucket then holds few disjoint pieces, however many intervals there
    were, and each point meets its bucket's pieces in one row: no pairs, and no
    aggregation afterwards, so points may also be a stream. Intervals with a null
    bound, or that end before they start, never match.
    """
    iv = (intervals.select(interval_key.alias("_ik"), start.alias("_is"), end.alias("_ie"), value.alias("_iv"))
          .where(F.col("_ik").isNotNull() & (F.col("_ie") >= F.col("_is")))
          .withColumn("_ib", F.explode(bucket_starts(F.col("_is"), F.col("_ie"), unit)))
          .groupBy("_ik", "_ib", "_iv", F.greatest("_is", "_ib").alias("_is")).agg(F.max("_ie").alias("_ie")))
    same = Window.partitionBy("_ik", "_ib", "_iv").orderBy("_is")
    reach = F.max("_ie").over(same.rowsBetween(Window.unboundedPreceding, -1))
    merged = (iv.withColumn("_gap", F.when(F.col("_is") <= reach, 0).otherwise(1))
              .withColumn("_piece", F.sum("_gap").over(same))
              .groupBy("_ik", "_ib", "_iv", "_piece").agg(F.min("_is").alias("_is"), F.max("_ie").alias("_ie"))
              .groupBy("_ik", "_ib").agg(F.collect_list(F.struct("_is", "_ie", "_iv")).alias("_pieces")))
    ts = F.col(point_ts)
    here = F.filter("_pieces", lambda p: (p["_is"] <= ts) & (p["_ie"] >= ts))
    joined = points.join(merged, (point_key == F.col("_ik")) & (F.date_trunc(unit, ts) == F.col("_ib")), "left")
    return joined.select(*points.columns, F.array_max(F.transform(here, lambda p: p["_iv"])).alias(out))
