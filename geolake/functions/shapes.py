"""Points, polygons and outlines as NumPy arrays: distances on the sphere and tests of what lies inside.

Edges are straight lines in longitude and latitude. Every function takes one
geometry, already decoded by :mod:`geolake.functions.wkb`, and works on all its edges at once.
"""

from __future__ import annotations

import numpy as np

from geolake.functions import wkb

#: Edges longer than this many degrees are cut before they are treated as straight lines through space.
_LONGEST_EDGE = 0.05


def point_of(geometry) -> tuple[float, float] | None:
    """Longitude and latitude of a well-known-binary point; None for anything else, and for points without coordinates."""
    shape = wkb.try_parse(geometry)
    if shape is None or shape.kind != 1 or not np.isfinite(shape.data[:, :2]).all() or not len(shape.data):
        return None
    return float(shape.data[0, 0]), float(shape.data[0, 1])


def rings_of(shape: wkb.Geometry | None) -> list[list[np.ndarray]]:
    """The rings of each polygon, outer ring first, without missing points; none for other geometries."""
    if shape is None or shape.kind not in (3, 6):
        return []
    polygons = [shape.data] if shape.kind == 3 else [part.data for part in shape.data]
    finite = [[ring[np.isfinite(ring[:, :2]).all(axis=1), :2] for ring in rings] for rings in polygons]
    return [rings for rings in finite if rings and len(rings[0])]


def unit_vectors(points: np.ndarray) -> np.ndarray:
    """Places on the unit sphere of points in degrees."""
    lon, lat = np.radians(points[:, 0]), np.radians(points[:, 1])
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def ball_around(polygons: list[list[np.ndarray]]) -> tuple[float, float, float, float] | None:
    """A corner of the shape as a unit vector, and a straight-line distance from it that no part of the shape exceeds."""
    if not polygons:
        return None
    corners = unit_vectors(np.concatenate([ring for rings in polygons for ring in rings]))
    far = np.sqrt(((corners - corners[0]) ** 2).sum(axis=1).max())
    # The margin covers edges that bend away from the straight line between their ends.
    return (*map(float, corners[0]), float(far * 1.1))


def _edges(ring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of a closed ring's edges, cut to at most ``_LONGEST_EDGE`` degrees; the short way round the globe."""
    start = ring
    step = np.roll(ring, -1, axis=0) - start
    step[:, 0] = (step[:, 0] + 180) % 360 - 180
    pieces = np.maximum(1, np.ceil(np.abs(step).max(axis=1) / _LONGEST_EDGE)).astype(int)
    of = np.repeat(np.arange(len(ring)), pieces)
    place = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    step = step[of] / pieces[of, None]
    start = start[of] + step * place[:, None]
    return start, start + step


def crossings(x: np.ndarray, y: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the edges lie to the right of each point, at its height."""
    low, high = starts[:, 1] <= y[:, None], ends[:, 1] <= y[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        at = starts[:, 0] + (y[:, None] - starts[:, 1]) * (ends[:, 0] - starts[:, 0]) / (ends[:, 1] - starts[:, 1])
    return ((low != high) & (at > x[:, None])).sum(axis=1)


def distance_to(lon: float, lat: float, polygons: list[list[np.ndarray]]) -> float:
    """Angle in radians between a point and the nearest spot of the polygons, 0 inside; holes are not part of them."""
    place = unit_vectors(np.array([[lon, lat]]))[0]
    least = np.inf
    for rings in polygons:
        inside = 0
        for ring in rings:
            starts, ends = _edges(ring)
            shift = np.array([lon + (starts[:, 0] - lon + 180) % 360 - 180 - starts[:, 0], np.zeros(len(starts))]).T
            inside += int(crossings(np.array([lon]), np.array([lat]), starts + shift, ends + shift)[0])
            a, b = unit_vectors(starts), unit_vectors(ends)
            along = b - a
            length = np.maximum((along**2).sum(axis=1), 1e-300)
            spot = a + along * np.clip(((place - a) * along).sum(axis=1) / length, 0, 1)[:, None]
            spot /= np.linalg.norm(spot, axis=1)[:, None]
            least = min(least, float(np.sqrt(((spot - place) ** 2).sum(axis=1).min())))
        if inside % 2:
            return 0.0
    return 2 * float(np.arcsin(min(1.0, least / 2)))
