"""Features in an outline, compared with a plain search for a spot inside on a fine grid of spots."""

from __future__ import annotations

import random

import pytest

from geolake import queries as q
from geolake.functions.outline import Outline, parse_outline
from geolake.model import CANADA_OUTLINE, DEFAULT_DATASETS
from geolake.plans.extract import FlatTableSource, extract_by_outline, extract_frame

from .shapes import box, line, multipolygon, point, polygon

# A square with a hole, and a triangle.
TEXT = "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 4 6, 6 6, 6 4, 4 4)), ((20 0, 30 0, 20 10, 20 0)))"


def _inside(x, y):
    return (0 < x < 10 and 0 < y < 10 and not (4 <= x <= 6 and 4 <= y <= 6)) or (x > 20 and y > 0 and x - 20 + y < 10)


@pytest.mark.parametrize(
    "geometry, expected",
    [
        (point(1, 1), True), (point(5, 5), False), (point(10, 5), False), (point(4, 5), False), (point(25, 5), False), (point(24.9, 5), True), (point(11, 5), False),
        (line((-5, 0), (15, 0)), False), (line((-5, -5), (15, 15)), True), (line((4.5, 4.5), (5.5, 5.5)), False), (line((4, 5), (6, 5)), False), (line((3, 5), (7, 5)), True),
        (line((20, 10), (30, 0)), False), (line((25, 5), (26, 6)), False), (line((12, 5), (18, 5)), False), (line((-1, 5), (31, 5)), True),
        (polygon(box(10, 0, 20, 10)), False), (polygon(box(4, 4, 6, 6)), False), (polygon(box(4.5, 4.5, 5.5, 5.5)), False), (polygon(box(4, 4, 6, 6.1)), True),
        (polygon(box(-50, -50, 50, 50)), True), (polygon(box(-50, -50, 50, 50), box(-1, -1, 31, 11)), False), (polygon(box(-50, -50, 50, 50), box(-1, -1, 15, 11)), True),
        (polygon(box(0, 0, 10, 10)), True), (multipolygon(polygon(box(11, 0, 12, 1)), polygon(box(1, 1, 2, 2))), True), (polygon([(30, 0), (30, 10), (20, 10)]), False),
        (None, False), (b"broken", False), (point(float("nan"), float("nan")), False),
    ],
)
def test_single_shapes(geometry, expected):
    rings = parse_outline(TEXT)
    assert Outline(rings).reached_by(geometry) == expected
    # Neither the direction nor the starting point of a ring matters.
    turned = [[ring[:-1][::-1][list(range(2, len(ring) - 1)) + [0, 1]] for ring in part] for part in rings]
    assert Outline(turned).reached_by(geometry) == expected


def test_equals_brute_force():
    draw, outline = random.Random(4), Outline(parse_outline(TEXT))
    for _ in range(600):
        x, y, w, h = draw.uniform(-3, 31), draw.uniform(-3, 12), draw.choice([0.01, 0.5, 3]), draw.choice([0.01, 0.5, 3])
        spots = [(x + w * i / 40, y + h * j / 40) for i in range(41) for j in range(41)]
        assert outline.reached_by(polygon(box(x, y, x + w, y + h))) == any(_inside(*s) for s in spots), (x, y, w, h)
        assert outline.reached_by(point(x, y)) == _inside(x, y)
        x2, y2 = draw.uniform(-3, 31), draw.uniform(-3, 12)
        found = outline.reached_by(line((x, y), (x2, y2)))
        assert found or not any(_inside(x + (x2 - x) * i / 500, y + (y2 - y) * i / 500) for i in range(501))


def test_extract_keeps_whole_rows(spark, sf001, tmp):
    source, outline = FlatTableSource(sf001), Outline(parse_outline(CANADA_OUTLINE))
    results = extract_by_outline(spark, source, tmp, CANADA_OUTLINE)
    assert [r.dataset for r in results] == list(DEFAULT_DATASETS)
    for r in results:
        whole, written = extract_frame(spark, source, r.dataset), spark.read.parquet(r.path)
        expected = sorted((f.id, f.version) for f in whole.select("id", "version", "geometry").collect() if outline.reached_by(f.geometry))
        assert written.columns == whole.columns and r.row_count == written.count() == len(expected)
        assert sorted((f.id, f.version) for f in written.collect()) == expected
        rest = [c for c in whole.columns if c != "names"]  # maps can't be compared
        assert written.select(rest).exceptAll(whole.select(rest)).count() == 0
    assert 0 < results[0].row_count < extract_frame(spark, source, DEFAULT_DATASETS[0]).count()
    assert q.extract_by_outline(spark, sf001).count() == sum(r.row_count for r in results)


def test_refuses_other_shapes():
    with pytest.raises(ValueError, match="POLYGON"):
        parse_outline("LINESTRING (0 0, 1 1)")
