import math
import random

from cellpulse.operators import spatial


def _hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_cells_equal_brute_force(spark):
    rnd = random.Random(3)
    pts = {}
    for i in range(60):
        pts[f"C{i:03d}"] = (rnd.uniform(37, 39), rnd.uniform(-123, -121))
    for i in range(8):  # a stacked site: identical coordinates
        pts[f"S{i:03d}"] = (38.0, -122.0)
    pts["F001"] = (0.5, 179.99)   # across the antimeridian from F002
    pts["F002"] = (0.5, -179.99)
    pts["P001"] = (89.99, 10.0)
    topo = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()],
                                 "cell_id string, latitude double, longitude double")
    k = 6
    got = {}
    for r in spatial.nearest_cells(topo, k).collect():
        got.setdefault(r["cell_id"], []).append((r["rank"], r["neighbor_cell_id"], r["distance_km"]))
    for cid, p in pts.items():
        want = sorted(((_hav(p, q), o) for o, q in pts.items() if o != cid))[:k]
        mine = sorted(got[cid])
        assert [o for _, o, _ in mine] == [o for _, o in want], cid
        assert all(math.isclose(d, w, abs_tol=1e-6) for (_, _, d), (w, _) in zip(mine, want))


def test_fewer_cells_than_k(spark):
    topo = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 1.0), ("C", -40.0, 100.0)],
                                 "cell_id string, latitude double, longitude double")
    rows = spatial.nearest_cells(topo, 6).collect()
    per = {}
    for r in rows:
        per.setdefault(r["cell_id"], []).append(r["neighbor_cell_id"])
    assert per == {"A": ["B", "C"], "B": ["A", "C"], "C": ["A", "B"]} or \
        {c: sorted(v) for c, v in per.items()} == {"A": ["B", "C"], "B": ["A", "C"], "C": ["A", "B"]}
    assert all(r["neighbor_cell_id"] != r["cell_id"] for r in rows)


def test_relation_audit_flags(spark):
    topo = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 1.1)],
                                 "cell_id string, latitude double, longitude double")
    rel = spark.createDataFrame([("A", "B"), ("A", "B"), ("B", "A"), ("A", "A"), ("A", "Z")],
                                "cell_id string, neighbor_cell_id string")
    out = {(r["cell_id"], r["neighbor_cell_id"]): r for r in spatial.relation_audit(rel, topo).collect()}
    assert out[("A", "B")]["copies"] == 2 and out[("A", "B")]["reverse_present"]
    assert out[("A", "A")]["is_self"] and out[("A", "A")]["reverse_present"]
    assert out[("A", "Z")]["neighbor_known"] is False and out[("A", "Z")]["distance_km"] is None
    assert math.isclose(out[("A", "B")]["distance_km"], _hav((1.0, 1.0), (1.0, 1.1)), rel_tol=1e-9)


def test_dense_cluster_equals_brute_force(spark):
    rnd = random.Random(11)
    pts = {f"D{i:04d}": (40.0 + rnd.uniform(0, 3e-4), -74.0 + rnd.uniform(0, 3e-4)) for i in range(300)}
    pts.update({f"R{i:02d}": (rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(10)})
    topo = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()],
                                 "cell_id string, latitude double, longitude double")
    got = {}
    for r in spatial.nearest_cells(topo, 3).collect():
        got.setdefault(r["cell_id"], []).append((r["rank"], r["neighbor_cell_id"]))
    for cid in list(pts)[::7] + [f"R{i:02d}" for i in range(10)]:
        want = [o for _, o in sorted((_hav(pts[cid], q), o) for o, q in pts.items() if o != cid)[:3]]
        assert [o for _, o in sorted(got[cid])] == want, cid


def test_remote_location_meets_only_the_near_side_of_a_cluster(spark):
    rnd = random.Random(5)
    points = [(40.0 + rnd.uniform(0, 1), -74.0 + rnd.uniform(0, 1)) for _ in range(20_000)]

    def vector(lat, lon):
        la, lo = math.radians(lat), math.radians(lon)
        return math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)

    candidates = spark.createDataFrame([vector(*p) for p in points], "nx double, ny double, nz double")
    far = (47.0, -60.0)
    remote = spark.createDataFrame([(*far, *vector(*far))],
                                   "latitude double, longitude double, qx double, qy double, qz double")
    edge = 2.0 ** -11
    cubes = {(r.bx, r.by, r.bz) for r in spatial.cubes_in_reach(remote, candidates, 7, edge).collect()}
    met = [p for p in points if tuple(math.floor(v / edge) for v in vector(*p)) in cubes]
    assert set(sorted(points, key=lambda p: _hav(far, p))[:7]) <= set(met) and len(met) < 200
