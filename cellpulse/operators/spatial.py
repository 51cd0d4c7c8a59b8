"""Exact k-nearest cells by great-circle distance, and neighbor-list audits.

``nearest_cells`` never pairs all cells. Points become unit vectors, in cubes
small enough to hold few locations. A location is first paired with the cells
in the 27 cubes around its own: once its (k+1)-th candidate is closer than one
edge, its answer is exact. Remote locations are left. For these, coarse cubes
are opened step by step; the counts in the cubes bound how far the (k+1)-th
candidate can be, and only cubes that reach within that bound are opened
further. A remote location next to a dense cluster so meets only the cluster's
near side. There is no special case for the antimeridian or the poles.

Cells at identical coordinates are folded into one location carrying only
its k+1 smallest cell ids (no other id of that location can ever make a
top-k list, as ties break by id), so a site that stacks many sectors on one
point cannot blow up the candidate pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cellpulse.functions.geo import EARTH_RADIUS_KM, haversine_km
from cellpulse.operators.joins import small_side
from cellpulse.session import ensure_checkpoint_dir

GROWTH = 4  # cube edges are powers of two, so that each cube lies in exactly one larger one
SALT_BUCKETS = 16
MAX_PER_CUBE = 64
MIN_CUBE = 2.0 ** -30  # about 6 mm on the Earth's surface


CUBE = ["bx", "by", "bz"]
PLACE = ["latitude", "longitude"]


def _cube(edge: float, *point: str):
    """The cube of edge ``edge`` around a point, as three numbers."""
    return [F.floor(F.col(axis) / edge).alias(name) for axis, name in zip(point, CUBE)]


def _unit_vector(lat: str, lon: str):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _top_ids_per_location(cells: DataFrame, keep: int) -> DataFrame:
    """Locations (lat, lon) with their ``keep`` smallest cell ids.

    Two-phase top-n: first within (location, salt), then within location,
    so a location holding a huge share of the cells is split across tasks.
    """
    salted = cells.withColumn("_salt", F.abs(F.hash("cell_id")) % SALT_BUCKETS)
    w1 = Window.partitionBy("latitude", "longitude", "_salt").orderBy("cell_id")
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= keep)
    w2 = Window.partitionBy("latitude", "longitude").orderBy("cell_id")
    return (first.drop("_r", "_salt").withColumn("_r", F.row_number().over(w2))
            .filter(F.col("_r") <= keep).drop("_r"))


def _closest(pairs: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest candidates of each location, by distance and id."""
    ranked = pairs.select(*PLACE, "qx", "qy", "qz", "nb_id", haversine_km(
        F.col("latitude"), F.col("longitude"), F.col("nb_lat"), F.col("nb_lon")).alias("distance_km"))
    order = Window.partitionBy(*PLACE).orderBy("distance_km", "nb_id")
    return ranked.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= keep).drop("_r")


def cubes_in_reach(locations: DataFrame, candidates: DataFrame, wanted: int, finest: float) -> DataFrame:
    """For each location the cubes of edge ``finest`` that can hold one of its ``wanted`` nearest candidates.

    ``locations`` have unit vectors ``qx, qy, qz``, ``candidates`` ``nx, ny, nz``.
    """
    edge = 2.0 * GROWTH
    near = locations
    for name in CUBE:  # the eight cubes that together hold the sphere
        near = near.withColumn(name, F.explode(F.array(F.lit(-1), F.lit(0)).cast("array<bigint>")))
    every = Window.partitionBy(*PLACE)
    while edge > finest:
        edge /= GROWTH
        filled = candidates.groupBy(*_cube(edge, "nx", "ny", "nz")).agg(F.count(F.lit(1)).alias("n"))
        inner = filled.select("n", *[F.col(name).alias(f"_{name}") for name in CUBE],
                              *[F.floor(F.col(name) / GROWTH).alias(name) for name in CUBE])
        near = near.join(inner, CUBE).drop(*CUBE).withColumnsRenamed({f"_{name}": name for name in CUBE})
        least, most = F.lit(0.0), F.lit(0.0)
        for axis, name in zip(("qx", "qy", "qz"), CUBE):
            low, high = F.col(name) * edge - F.col(axis), (F.col(name) + 1) * edge - F.col(axis)
            least += F.pow(F.greatest(low, -high, F.lit(0.0)), 2)
            most += F.pow(F.greatest(-low, high), 2)
        near = near.withColumn("_least", F.sqrt(least)).withColumn("_most", F.sqrt(most))
        near = near.withColumn("_within", F.sum("n").over(every.orderBy("_most")))
        bound = F.min(F.when(F.col("_within") >= wanted, F.col("_most"))).over(every)
        near = (near.withColumn("_bound", bound).filter(F.col("_least") <= F.col("_bound") + 1e-12)
                .select(*PLACE, "qx", "qy", "qz", *CUBE))
    return near


def nearest_cells(topology: DataFrame, k: int = 6) -> DataFrame:
    """For every cell, its ``k`` nearest other cells by haversine distance.

    Ordered by distance, then neighbor id; ``rank`` 1..k. A cell never lists
    itself; cells at identical coordinates are at distance 0.
    """
    ensure_checkpoint_dir(topology.sparkSession)
    cells = (topology.select("cell_id", *PLACE).dropDuplicates(["cell_id"])
             .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    x, y, z = _unit_vector("latitude", "longitude")
    candidates = (_top_ids_per_location(cells, k + 1)
                  .select(F.col("cell_id").alias("nb_id"), F.col("latitude").alias("nb_lat"),
                          F.col("longitude").alias("nb_lon"), x.alias("nx"), y.alias("ny"), z.alias("nz"))
                  .checkpoint())
    locations = candidates.select(F.col("nb_lat").alias("latitude"), F.col("nb_lon").alias("longitude"),
                                  F.col("nx").alias("qx"), F.col("ny").alias("qy"), F.col("nz").alias("qz")).distinct()
    total = candidates.count()
    wanted = min(k + 1, total)

    # Around a point of an even spread, a circle of radius ``spread`` holds twice the cells asked for.
    spread = math.sqrt(8.0 * (k + 1) / max(1, total))
    edge = 2.0
    while edge / GROWTH >= spread:
        edge /= GROWTH
    while edge > MIN_CUBE and not locations.groupBy(*_cube(edge, "qx", "qy", "qz")).count().filter(
            F.col("count") > MAX_PER_CUBE).isEmpty():
        edge /= GROWTH

    placed = candidates.select("nb_id", "nb_lat", "nb_lon", *_cube(edge, "nx", "ny", "nz"))
    around = locations.select("*", *_cube(edge, "qx", "qy", "qz"))
    for name in CUBE:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + d for d in (-1, 0, 1)])))
    first = _closest(around.join(placed, CUBE), k + 1)
    # Great-circle radius that is certainly searched: a chord of one edge.
    radius = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, edge / 2.0)) * (1 - 1e-9)
    place = Window.partitionBy(*PLACE)
    first = first.withColumn("_done", (F.count(F.lit(1)).over(place) >= wanted)
                             & (F.max("distance_km").over(place) <= radius)).checkpoint()
    found = first.filter("_done").drop("_done")
    remote = first.filter(~F.col("_done")).select(*PLACE, "qx", "qy", "qz").distinct()
    if not remote.isEmpty():
        reach = cubes_in_reach(remote, candidates, wanted, edge)
        found = found.unionByName(_closest(reach.join(placed, CUBE), k + 1))

    # Each cell takes its location's list without itself, first k.
    per_cell = cells.join(found, PLACE).filter(F.col("nb_id") != F.col("cell_id"))
    w = Window.partitionBy("cell_id").orderBy("distance_km", "nb_id")
    return (per_cell.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("cell_id", "rank", F.col("nb_id").alias("neighbor_cell_id"), "distance_km"))


def relation_audit(relations: DataFrame, topology: DataFrame) -> DataFrame:
    """Each distinct configured relation with copies, self, known and reverse flags."""
    pairs = relations.groupBy("cell_id", "neighbor_cell_id").agg(F.count(F.lit(1)).alias("copies"))
    loc = topology.select("cell_id", "latitude", "longitude").dropDuplicates(["cell_id"])
    src = small_side(loc.select(F.col("cell_id").alias("_s"), F.col("latitude").alias("_slat"),
                                F.col("longitude").alias("_slon")))
    dst = small_side(loc.select(F.col("cell_id").alias("_d"), F.col("latitude").alias("_dlat"),
                                F.col("longitude").alias("_dlon")))
    rev = pairs.select(F.col("neighbor_cell_id").alias("_ra"), F.col("cell_id").alias("_rb"),
                       F.lit(True).alias("_rev"))
    out = (pairs.join(src, pairs["cell_id"] == src["_s"], "left")
           .join(dst, pairs["neighbor_cell_id"] == dst["_d"], "left")
           .join(rev, (pairs["cell_id"] == rev["_ra"]) & (pairs["neighbor_cell_id"] == rev["_rb"]),
                 "left"))
    both = F.col("_s").isNotNull() & F.col("_d").isNotNull()
    return out.select(
        "cell_id", "neighbor_cell_id", "copies",
        (F.col("cell_id") == F.col("neighbor_cell_id")).alias("is_self"),
        F.col("_s").isNotNull().alias("source_known"),
        F.col("_d").isNotNull().alias("neighbor_known"),
        F.coalesce(F.col("_rev"), F.lit(False)).alias("reverse_present"),
        F.when(both, haversine_km(F.col("_slat"), F.col("_slon"), F.col("_dlat"), F.col("_dlon")))
        .alias("distance_km"))
