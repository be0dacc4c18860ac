"""Which geometries reach into an outline, such as a country's border.

The outline's box is cut into cells once: cells inside, cells outside and cells that the edge
runs through. A geometry whose extent lies in cells of one kind is decided by a lookup, and only those
near the edge are compared with the edge itself, and there only with the part at their height.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake.functions import shapes, wkb

#: Cells along each side of the outline's box.
_CELLS = 256
#: A spot closer to the edge than this many degrees (under a micrometre on the ground) lies on it.
_ON_EDGE = 1e-12


def parse_outline(text: str) -> list[list[np.ndarray]]:
    """The rings of each polygon of a POLYGON or MULTIPOLYGON in well-known text."""
    kind, _, body = text.strip().partition("(")
    points = re.sub(r"([^\s,()]+)\s+([^\s,()]+)(\s+[^\s,()]+)*", r"[\1,\2]", "(" + body)
    rings = json.loads(points.replace("(", "[").replace(")", "]"))
    kinds = {"POLYGON": [rings], "MULTIPOLYGON": rings}
    if kind.split()[0].upper() not in kinds:
        raise ValueError(f"an outline must be a POLYGON or MULTIPOLYGON: {text[:80]!r}")
    return [[np.array(ring, float) for ring in polygon] for polygon in kinds[kind.split()[0].upper()]]


class Outline:
    """An outline ready to be compared with many geometries. Its edge is not part of it, and neither are holes."""

    def __init__(self, polygons: list[list[np.ndarray]]):
        rings = [ring for polygon in polygons for ring in polygon]
        self.starts = np.concatenate(rings)
        self.ends = np.concatenate([np.roll(ring, -1, axis=0) for ring in rings])
        self.low = self.starts.min(axis=0)
        self.width = np.maximum((self.starts.max(axis=0) - self.low) / _CELLS, 1e-9)
        self.spots = [self._spot_inside(polygon) for polygon in polygons]

        pieces = np.ceil(np.abs(self.ends - self.starts) / self.width * 2).max(axis=1).astype(int) + 1
        of = np.repeat(np.arange(len(pieces)), pieces)
        place = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        step = (self.ends - self.starts)[of] / pieces[of, None]
        a = self._cell(self.starts[of] + step * place[:, None])
        b = self._cell(self.starts[of] + step * (place[:, None] + 1))
        edge = np.zeros((_CELLS + 1, _CELLS + 1), bool)
        for x in (a[:, 0], b[:, 0]):
            for y in (a[:, 1], b[:, 1]):
                edge[x, y] = True
        middle = self.low + (np.stack(np.meshgrid(*[np.arange(_CELLS + 1)] * 2, indexing="ij"), -1) + 0.5) * self.width
        inside = np.stack([shapes.crossings(row[:, 0], row[:, 1], self.starts, self.ends) % 2 == 1 for row in middle])
        # Sums from the first cell on tell how many cells of a kind any box has.
        total = lambda kind: np.pad(kind.astype(np.int64), ((1, 0), (1, 0))).cumsum(0).cumsum(1)
        self.inside, self.outside = total(inside & ~edge), total(~inside & ~edge)

    def _cell(self, points: np.ndarray) -> np.ndarray:
        return np.clip(np.floor((points - self.low) / self.width), 0, _CELLS).astype(int)

    @staticmethod
    def _spot_inside(polygon: list[np.ndarray]) -> np.ndarray:
        """A spot well inside a polygon: the middle of its widest part at some height between two corners."""
        starts, ends = np.concatenate(polygon), np.concatenate([np.roll(ring, -1, axis=0) for ring in polygon])
        heights = np.unique(starts[:, 1])
        gap = int(np.argmax(np.diff(heights))) if len(heights) > 1 else 0
        y = heights[gap : gap + 2].mean()
        cut = (starts[:, 1] <= y) != (ends[:, 1] <= y)
        a, b = starts[cut], ends[cut]
        x = np.sort(a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]))
        if len(x) < 2:
            return np.array([np.nan, np.nan])
        widest = 2 * int(np.argmax(x[1::2] - x[::2]))
        return np.array([x[widest : widest + 2].mean(), y])

    def _holds(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bool:
        """Whether any of the points lies inside, off the edge."""
        inside = points[shapes.crossings(points[:, 0], points[:, 1], starts, ends) % 2 == 1]
        along = ends - starts
        length = np.maximum((along**2).sum(axis=1), 1e-300)
        for point in inside:
            share = np.clip(((point - starts) * along).sum(axis=1) / length, 0, 1)
            if ((starts + along * share[:, None] - point) ** 2).sum(axis=1).min() > _ON_EDGE**2:
                return True
        return False

    def _path_enters(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether any of the straight lines from ``a`` to ``b`` has a spot inside: one between two crossings of the edge."""
        low, high = min(a[:, 1].min(), b[:, 1].min()), max(a[:, 1].max(), b[:, 1].max())
        near = (np.minimum(self.starts[:, 1], self.ends[:, 1]) <= high) & (np.maximum(self.starts[:, 1], self.ends[:, 1]) >= low)
        starts, ends = self.starts[near], self.ends[near]
        if not len(starts):
            return False
        edge, path = ends - starts, b - a
        for start, step in zip(a, path):
            to = starts - start
            cross = step[0] * edge[:, 1] - step[1] * edge[:, 0]
            with np.errstate(divide="ignore", invalid="ignore"):
                at = (to[:, 0] * edge[:, 1] - to[:, 1] * edge[:, 0]) / cross
                on = (to[:, 0] * step[1] - to[:, 1] * step[0]) / cross
            cuts = np.sort(np.r_[0.0, at[(at > 0) & (at < 1) & (on > -1e-9) & (on < 1 + 1e-9)], 1.0])
            if self._holds(start + step * ((cuts[:-1] + cuts[1:]) / 2)[:, None], starts, ends):
                return True
        return False

    def _reaches_in(self, shape: wkb.Geometry) -> bool:
        if shape.kind >= 4:
            return any(self._reaches_in(part) for part in shape.data)
        lines = [line[np.isfinite(line[:, :2]).all(axis=1), :2] for line in (shape.data if shape.kind == 3 else [shape.data])]
        lines = [line for line in lines if len(line)]
        for line in lines:
            ends = line[1:] if len(line) > 1 else line
            if self._path_enters(line[: len(ends)], ends):
                return True
        if shape.kind != 3 or not lines:
            return False
        # No edge of the polygon lies inside, so each part of the outline is either covered whole or not at all.
        starts, ends = np.concatenate(lines), np.concatenate([np.roll(line, -1, axis=0) for line in lines])
        return any(shapes.crossings(spot[:1], spot[1:], starts, ends)[0] % 2 == 1 for spot in self.spots)

    def reached_by(self, geometry) -> bool:
        """Whether any spot of a well-known-binary geometry lies inside; False for missing, malformed and empty ones."""
        shape = wkb.try_parse(geometry)
        found = [line[np.isfinite(line[:, :2]).all(axis=1), :2] for line, _ in wkb.sequences(shape)] if shape else []
        if not any(map(len, found)):
            return False
        points = np.concatenate(found)
        least, most = points.min(axis=0), points.max(axis=0)
        top = self.low + self.width * _CELLS
        if (most < self.low).any() or (least > top).any():
            return False
        if (least >= self.low).all() and (most <= top).all():
            (x0, y0), (x1, y1) = self._cell(np.stack([least, most]))
            of = lambda total: total[x1 + 1, y1 + 1] - total[x0, y1 + 1] - total[x1 + 1, y0] + total[x0, y0]
            cells = (x1 - x0 + 1) * (y1 - y0 + 1)
            if of(self.inside) == cells:
                return True
            if of(self.outside) == cells:
                return False
        return self._reaches_in(shape)


def reaches_into(geometry: Column, outline: str) -> Column:
    """Whether any spot of each geometry lies inside an outline given as well-known text; touching the edge isn't enough."""
    ready = Outline(parse_outline(outline))

    @F.pandas_udf(T.BooleanType())
    def reached(geometries: pd.Series) -> pd.Series:
        return pd.Series([ready.reached_by(g) for g in geometries], dtype=bool)

    return reached(geometry)
