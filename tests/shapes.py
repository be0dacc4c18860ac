"""Well-known binary of simple shapes, built for tests."""

from __future__ import annotations

import struct


def point(x, y):
    return struct.pack("<BIdd", 1, 1, x, y)


def line(*points):
    return struct.pack("<BII", 1, 2, len(points)) + b"".join(struct.pack("<dd", *p) for p in points)


def polygon(*rings):
    closed = [[*ring, ring[0]] for ring in rings]
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(struct.pack("<I", len(r)) + b"".join(struct.pack("<dd", *p) for p in r) for r in closed)


def multipolygon(*polygons):
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
