import itertools
import math
import random
from fractions import Fraction

import pytest

from tessera.operators.spatial import edge_tests, locate, locate_by_cells, polygon_edges, ring_edges, split_by_border

GEOM = "id string, geometry array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    pts = list(pts)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def polygons(spark, shapes):
    return spark.createDataFrame([(k, v) for k, v in shapes.items()], GEOM)


def grid_points(spark, xs, ys):
    pts = [(f"{x}:{y}", float(x), float(y)) for x, y in itertools.product(xs, ys)]
    return spark.createDataFrame(pts, "pid string, x double, y double")


def pairs(df):
    return sorted((r["pid"], r["id"]) for r in df.collect())


def test_triangle_integer_points(spark):
    tri = polygons(spark, {"T": [[ring((0, 0), (4, 0), (0, 4))]]})
    pts = grid_points(spark, range(-1, 6), range(-1, 6))
    assert len(pairs(locate(pts, ["pid"], "x", "y", tri, "id", band=0.7, cell=1.3))) == 3
    assert len(pairs(locate(pts, ["pid"], "x", "y", tri, "id", predicate="intersects",
                            band=0.7, cell=1.3))) == 15


def test_holes_edges_vertices_islands_and_overlaps(spark):
    shapes = {
        "H": [[ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))],
              [ring((20, 20), (22, 20), (22, 22), (20, 22))]],            # hole + island
        "O": [[ring((8, 8), (12, 8), (12, 12), (8, 12))]],                # overlaps H
    }
    geo = polygons(spark, shapes)
    pts = spark.createDataFrame([
        ("hole", 5.0, 5.0), ("hole_edge", 4.0, 5.0), ("inside", 2.0, 2.0),
        ("vertex", 0.0, 0.0), ("top_edge", 5.0, 10.0), ("island", 21.0, 21.0),
        ("overlap", 9.0, 9.0), ("outside", -1.0, 5.0), ("shared", 10.0, 9.0),
    ], "pid string, x double, y double")
    within = pairs(locate(pts, ["pid"], "x", "y", geo, "id", band=0.5, cell=1.0))
    touch = pairs(locate(pts, ["pid"], "x", "y", geo, "id", predicate="intersects",
                         band=0.5, cell=1.0))
    assert within == [("inside", "H"), ("island", "H"), ("overlap", "H"), ("overlap", "O"),
                      ("shared", "O")]
    assert touch == [("hole_edge", "H"), ("inside", "H"), ("island", "H"), ("overlap", "H"),
                     ("overlap", "O"), ("shared", "H"), ("shared", "O"), ("top_edge", "H"),
                     ("vertex", "H")]


def _brute(px, py, parts):
    """Exact even-odd and edge test with rational arithmetic."""
    within = touch_any = False
    for rings in parts:
        crossings, touch = 0, False
        for r in rings:
            for a, b in zip(r, r[1:]):
                x1, y1, x2, y2 = (Fraction(a["x"]), Fraction(a["y"]), Fraction(b["x"]), Fraction(b["y"]))
                c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if c == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    touch = True
                if (y1 > py) != (y2 > py):
                    xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    if px < xi:
                        crossings += 1
        inside = crossings % 2 == 1
        within |= inside and not touch
        touch_any |= inside or touch
    return within, touch_any


@pytest.mark.parametrize("seed", [1, 2])
def test_random_concave_polygons_match_exact_arithmetic(spark, seed):
    rng = random.Random(seed)
    shapes = {}
    for k in range(6):
        cx, cy = rng.randint(0, 20), rng.randint(-20, 0)
        pts = []
        for i in range(9):
            import math
            ang = 2 * math.pi * i / 9
            rad = rng.choice([2, 3, 4, 5])
            pts.append((cx + round(rad * math.cos(ang) * 2) / 2, cy + round(rad * math.sin(ang) * 2) / 2))
        shapes[f"P{k}"] = [[ring(*pts)]]
    geo = polygons(spark, shapes)
    xs = [x / 2 for x in range(-12, 52)]
    ys = [y / 2 for y in range(-52, 12)]
    pts = grid_points(spark, xs, ys)
    within = set(pairs(locate(pts, ["pid"], "x", "y", geo, "id", band=0.75, cell=2.0)))
    touch = set(pairs(locate(pts, ["pid"], "x", "y", geo, "id", predicate="intersects",
                             band=0.75, cell=2.0)))
    exp_w, exp_t = set(), set()
    for x, y in itertools.product(xs, ys):
        for k, parts in shapes.items():
            w, t = _brute(Fraction(x), Fraction(y), parts)
            if w:
                exp_w.add((f"{x}:{y}", k))
            if t:
                exp_t.add((f"{x}:{y}", k))
    assert within == exp_w
    assert touch == exp_t
    assert within <= touch


def test_cells_inside_a_detailed_ward_are_located_once(spark):
    # A made-up star-shaped ward with 10,000 vertices and a hole, and a small neighbour that shares a vertex.
    n = 10_000
    turn = [2 * math.pi * i / n for i in range(n)]
    outer = [(20 + (1.5 + 0.2 * math.sin(9 * t)) * math.cos(t), -30 + (1.5 + 0.2 * math.sin(9 * t)) * math.sin(t)) for t in turn]
    hole = [(20.3, -30.3), (20.3, -30.0), (20.0, -30.0), (20.3, -30.3)]
    shapes = [("star", [[outer + outer[:1], hole]]), ("box", [[[outer[0], (22.5, -30.0), (22.5, -29.0), outer[0]]]])]
    wards = spark.createDataFrame(shapes, "id string, geometry array<array<array<struct<x:double,y:double>>>>")
    rng = random.Random(6)
    points = [(i, rng.uniform(18, 23), rng.uniform(-32, -28)) for i in range(3000)]
    points += [(5000, *outer[0]), (5001, 20.3, -30.1), (5002, 20.1, -30.0), (5003, 20.4, -30.0), (5004, None, 1.0)]
    frame = spark.createDataFrame(points, "pid long, px double, py double")
    for predicate in ("within", "intersects"):
        plain = {tuple(r) for r in locate(frame, ["pid"], "px", "py", wards, "id", predicate=predicate).collect()}
        rows = locate_by_cells(frame, ["pid"], "px", "py", wards, "id", predicate=predicate).collect()
        assert {tuple(r) for r in rows} == plain and len(rows) == len(plain)
    edges = polygon_edges(wards, "id")
    frame = spark.range(40_000).selectExpr("id pid", "18 + 0.0251 * (id % 200) px", "-32 + 0.0201 * (id div 200) py")
    frame = frame.selectExpr("pid", "double(px) px", "double(py) py")
    free, border = split_by_border(frame, "px", "py", ring_edges(wards, "id"), 0.1)
    cells = free.groupBy("cx", "cy").agg({"px": "min", "py": "min"}).toDF("cx", "cy", "px", "py")
    tests = [edge_tests(df, key, "px", "py", edges, "id").count() for df, key in
             ((frame, ["pid"]), (border, ["pid"]), (cells, ["cx", "cy"]))]
    assert tests[1] + tests[2] < tests[0] * 0.4
