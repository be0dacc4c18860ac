"""Well-known-binary (WKB) geometry codec used inside vectorised UDFs.

Handles both byte orders, ISO (1000/2000/3000 offsets) and extended (flag bits,
optional SRID) type codes, Point, LineString, Polygon, their Multi forms and
GeometryCollection, empty geometries and Z/M coordinates. Coordinates are read
with ``numpy.frombuffer`` so one geometry costs a handful of Python calls.

The module imports only the standard library and numpy: it is shipped to
executors inside the UDF closures.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# WKB geometry type codes and their well-known-text names.
TYPE_NAMES = {
    1: "POINT",
    2: "LINESTRING",
    3: "POLYGON",
    4: "MULTIPOINT",
    5: "MULTILINESTRING",
    6: "MULTIPOLYGON",
    7: "GEOMETRYCOLLECTION",
}
# Part type required by each Multi type.
MULTI_PART = {4: 1, 5: 2, 6: 3}

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


class WkbError(ValueError):
    """The bytes are not exactly one complete geometry of a known type."""


class Geometry:
    """A decoded geometry.

    ``data`` depends on ``kind``: an (n, dims) array for points and lines, a list
    of ring arrays for polygons, a list of Geometry for multi types and collections.
    """

    __slots__ = ("kind", "has_z", "has_m", "data")

    def __init__(self, kind: int, has_z: bool, has_m: bool, data):
        self.kind = kind
        self.has_z = has_z
        self.has_m = has_m
        self.data = data

    @property
    def dims(self) -> int:
        return 2 + int(self.has_z) + int(self.has_m)

    @property
    def dim_label(self) -> str:
        if self.has_z and self.has_m:
            return " ZM"
        if self.has_z:
            return " Z"
        if self.has_m:
            return " M"
        return ""

    @property
    def type_name(self) -> str:
        return TYPE_NAMES[self.kind]


def _read_coords(buf: bytes, off: int, count: int, dims: int, endian: str) -> tuple[np.ndarray, int]:
    size = count * dims * 8
    if count < 0 or off + size > len(buf):
        raise WkbError("truncated coordinates")
    arr = np.frombuffer(buf, dtype=endian + "f8", count=count * dims, offset=off).reshape(count, dims)
    return arr.astype(np.float64, copy=False), off + size


def _read_count(buf: bytes, off: int, endian: str) -> tuple[int, int]:
    if off + 4 > len(buf):
        raise WkbError("truncated count")
    return struct.unpack_from(endian + "I", buf, off)[0], off + 4


def _parse(buf: bytes) -> tuple[Geometry, int]:
    """The geometry at the start of ``buf`` and where it ends; collections may nest to any depth."""
    off, unfinished = 0, []
    while True:
        geom, missing, off = _read_header(buf, off)
        if missing:
            unfinished.append([geom, missing])
            continue
        while unfinished:
            whole, missing = unfinished[-1]
            if geom.kind != MULTI_PART.get(whole.kind, geom.kind):
                raise WkbError("wrong part type in multi geometry")
            whole.data.append(geom)
            unfinished[-1][1] = missing - 1
            if missing > 1:
                break
            geom = unfinished.pop()[0]
        else:
            return geom, off


def _read_header(buf: bytes, off: int) -> tuple[Geometry, int, int]:
    """A geometry, the number of parts that follow it and belong to it, and where they start."""
    if off + 5 > len(buf):
        raise WkbError("truncated header")
    order = buf[off]
    if order == 1:
        endian = "<"
    elif order == 0:
        endian = ">"
    else:
        raise WkbError("bad byte order")
    code = struct.unpack_from(endian + "I", buf, off + 1)[0]
    off += 5
    has_z = bool(code & 0x80000000)
    has_m = bool(code & 0x40000000)
    if code & 0x20000000:
        if off + 4 > len(buf):
            raise WkbError("truncated SRID")
        off += 4
    code &= 0x0FFFFFFF
    base, modifier = code % 1000, code // 1000
    if modifier == 1:
        has_z = True
    elif modifier == 2:
        has_m = True
    elif modifier == 3:
        has_z = has_m = True
    elif modifier != 0:
        raise WkbError("unknown dimension code")
    if base not in TYPE_NAMES:
        raise WkbError("unknown geometry type")
    dims = 2 + int(has_z) + int(has_m)
    if base == 1:
        coords, off = _read_coords(buf, off, 1, dims, endian)
        return Geometry(1, has_z, has_m, coords), 0, off
    if base == 2:
        n, off = _read_count(buf, off, endian)
        coords, off = _read_coords(buf, off, n, dims, endian)
        return Geometry(2, has_z, has_m, coords), 0, off
    if base == 3:
        nrings, off = _read_count(buf, off, endian)
        if nrings * 4 > len(buf) - off:
            raise WkbError("truncated rings")
        rings = []
        for _ in range(nrings):
            n, off = _read_count(buf, off, endian)
            ring, off = _read_coords(buf, off, n, dims, endian)
            rings.append(ring)
        return Geometry(3, has_z, has_m, rings), 0, off
    nparts, off = _read_count(buf, off, endian)
    if nparts * 5 > len(buf) - off:
        raise WkbError("truncated parts")
    return Geometry(base, has_z, has_m, []), nparts, off


def parse(buf) -> Geometry:
    """Decode exactly one geometry; trailing bytes or truncation raise :class:`WkbError`."""
    if isinstance(buf, memoryview):
        buf = buf.tobytes()
    elif isinstance(buf, bytearray):
        buf = bytes(buf)
    geom, off = _parse(buf)
    if off != len(buf):
        raise WkbError("trailing bytes after geometry")
    return geom


def try_parse(buf) -> Geometry | None:
    """Decode, or None for NULL or malformed input."""
    if buf is None:
        return None
    try:
        return parse(buf)
    except (WkbError, struct.error, ValueError):
        return None


# ---------------------------------------------------------------- well-known text


def format_number(value: float) -> str:
    """Shortest decimal that reads back as the same double, without a trailing ``.0``.

    Python's ``repr`` already switches to exponent form below 1e-4 and from 1e16,
    which is the conventional WKT rendering (``45``, ``-75.5``, ``1e-05``, ``1e+21``).
    """
    text = repr(float(value))
    if text.endswith(".0"):
        text = text[:-2]
    return text


def _point_text(row: np.ndarray) -> str:
    return " ".join(format_number(v) for v in row)


def _seq_text(coords: np.ndarray) -> str:
    return "(" + ", ".join(_point_text(row) for row in coords) + ")"


def _is_empty_point(coords: np.ndarray) -> bool:
    return coords.shape[0] == 0 or bool(np.all(np.isnan(coords)))


def _body(geom: Geometry) -> str:
    """Coordinates part of the WKT, or ``EMPTY``."""
    kind, data = geom.kind, geom.data
    if kind == 1:
        return "EMPTY" if _is_empty_point(data) else "(" + _point_text(data[0]) + ")"
    if kind == 2:
        return "EMPTY" if data.shape[0] == 0 else _seq_text(data)
    if kind == 3:
        return "EMPTY" if not data else "(" + ", ".join(_seq_text(r) for r in data) + ")"
    if not data:
        return "EMPTY"
    if kind == 4:
        return "(" + ", ".join("EMPTY" if _is_empty_point(p.data) else _point_text(p.data[0]) for p in data) + ")"
    return "(" + ", ".join(_body(p) for p in data) + ")"


def to_wkt(geom: Geometry) -> str:
    """Well-known text: upper-case type, dimension label, then coordinates."""
    out, left = [], [geom]
    while left:
        item = left.pop()
        if isinstance(item, str):
            out.append(item)
        elif item.kind == 7 and item.data:
            out.append(f"{item.type_name}{item.dim_label} (")
            left.append(")")
            for index, part in reversed(list(enumerate(item.data))):
                left += [part, ", "] if index else [part]
        else:
            out.append(f"{item.type_name}{item.dim_label} {_body(item)}")
    return "".join(out)


def wkb_to_wkt(buf) -> str | None:
    geom = try_parse(buf)
    return None if geom is None else to_wkt(geom)


def type_label(buf) -> str | None:
    """Type name with dimension label (``POINT Z``), ``INVALID`` for bad bytes, None for NULL."""
    if buf is None:
        return None
    geom = try_parse(buf)
    return "INVALID" if geom is None else geom.type_name + geom.dim_label


# ---------------------------------------------------------------- decoding to arrays


def sequences(geom: Geometry) -> list[tuple[np.ndarray, int]]:
    """Coordinate sequences in stored order, each with its 0-based top-level part index.

    A point or line is one sequence, a polygon one per ring; a multi geometry or
    collection gives the sequences of its parts, all tagged with the part's index.
    """
    out: list[tuple[np.ndarray, int]] = []
    if geom.kind in (1, 2, 3):
        _collect(geom, 0, out)
    else:
        for index, sub in enumerate(geom.data):
            _collect(sub, index, out)
    return out


def _collect(geom: Geometry, part: int, out: list) -> None:
    left = [geom]
    while left:
        item = left.pop()
        if item.kind in (1, 2):
            out.append((item.data, part))
        elif item.kind == 3:
            out.extend((ring, part) for ring in item.data)
        else:
            left.extend(reversed(item.data))


def decode(buf) -> dict | None:
    """Type, dimension and coordinate sequences; None for NULL or malformed bytes."""
    geom = try_parse(buf)
    if geom is None:
        return None
    seqs = sequences(geom)
    return {
        "geom_type": geom.type_name,
        "dims": geom.dims,
        "coords": [seq.tolist() for seq, _ in seqs],
        "part": [p for _, p in seqs],
    }


def _xy(geom: Geometry) -> np.ndarray:
    arrays = [seq[:, :2] for seq, _ in sequences(geom) if seq.shape[0]]
    if not arrays:
        return np.empty((0, 2))
    return np.concatenate(arrays)


def extent(buf) -> tuple[float, float, float, float] | None:
    """(xmin, xmax, ymin, ymax) over all points, NaN points ignored; None if there are none."""
    geom = try_parse(buf)
    if geom is None:
        return None
    xy = _xy(geom)
    xy = xy[~np.isnan(xy).any(axis=1)]
    if xy.shape[0] == 0:
        return None
    return (float(xy[:, 0].min()), float(xy[:, 0].max()), float(xy[:, 1].min()), float(xy[:, 1].max()))


def line_endpoints(buf) -> list[list[float]] | None:
    """First and last point of each line part of a LineString or MultiLineString, else None."""
    geom = try_parse(buf)
    if geom is None or geom.kind not in (2, 5):
        return None
    lines = [geom.data] if geom.kind == 2 else [p.data for p in geom.data]
    ends = []
    for line in lines:
        if line.shape[0] == 0:
            continue
        for row in (line[0], line[-1]):
            x, y = float(row[0]), float(row[1])
            if not (math.isnan(x) or math.isnan(y)):
                ends.append([x, y])
    return ends


# ---------------------------------------------------------------- ellipsoidal area

_E2 = WGS84_F * (2 - WGS84_F)
_E = math.sqrt(_E2)


def _authalic_q(lat_rad: np.ndarray) -> np.ndarray:
    """The ``q`` function of the ellipsoid's equal-area cylindrical projection."""
    s = np.sin(lat_rad)
    es = _E * s
    return (1 - _E2) * (s / (1 - _E2 * s * s) - (1 / (2 * _E)) * np.log((1 - es) / (1 + es)))


def ring_area(ring: np.ndarray) -> float:
    """Area in square metres enclosed by a ring of (lon, lat) degrees on WGS-84.

    The ring is mapped to the ellipsoid's equal-area cylindrical projection
    (x = a*lon, y = a*q(lat)/2) and measured with the shoelace formula,
    relative to its first vertex to keep precision for small footprints.
    """
    if ring.shape[0] < 3:
        return 0.0
    pts = ring[:, :2]
    pts = pts[~np.isnan(pts).any(axis=1)]
    if pts.shape[0] < 3:
        return 0.0
    lon = np.radians(pts[:, 0])
    dlon = np.unwrap(lon - lon[0])
    x = WGS84_A * dlon
    q = _authalic_q(np.radians(pts[:, 1]))
    y = WGS84_A * (q - q[0]) / 2
    return abs(float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))) / 2


def polygon_areas(buffers) -> np.ndarray:
    """Areas of many geometries at once; NaN where a value is not a Polygon or MultiPolygon.

    Rings of the whole batch are concatenated and measured with array operations
    (one shoelace sum per ring via ``np.add.reduceat``), so the per-row Python
    work is only the parse.
    """
    n = len(buffers)
    out = np.full(n, np.nan)
    owners, signs, rings = [], [], []
    for i, buf in enumerate(buffers):
        geom = None if buf is None else try_parse(buf)
        if geom is None or geom.kind not in (3, 6):
            continue
        out[i] = 0.0
        for poly in [geom.data] if geom.kind == 3 else [p.data for p in geom.data]:
            for index, ring in enumerate(poly):
                pts = ring[:, :2]
                if pts.shape[0] >= 3:
                    owners.append(i)
                    signs.append(1.0 if index == 0 else -1.0)
                    rings.append(pts)
    if not rings:
        return out
    sizes = np.fromiter((r.shape[0] for r in rings), dtype=np.int64, count=len(rings))
    pts = np.concatenate(rings)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    ring_of = np.repeat(np.arange(len(rings)), sizes)
    lon = np.radians(pts[:, 0])
    lat = np.radians(pts[:, 1])
    # Longitudes relative to each ring's first vertex, wrapped to (-pi, pi].
    dlon = lon - lon[starts][ring_of]
    dlon = (dlon + np.pi) % (2 * np.pi) - np.pi
    q = _authalic_q(lat)
    x = WGS84_A * dlon
    y = WGS84_A * (q - q[starts][ring_of]) / 2
    nxt = np.arange(pts.shape[0]) + 1
    nxt[starts + sizes - 1] = starts
    terms = x * y[nxt] - x[nxt] * y
    terms[np.isnan(terms)] = 0.0
    ring_areas = np.abs(np.add.reduceat(terms, starts)) / 2
    np.add.at(out, np.asarray(owners), np.asarray(signs) * ring_areas)
    return out


def polygon_area(buf) -> float | None:
    """Area of a Polygon or MultiPolygon (outer rings minus holes); None otherwise."""
    geom = try_parse(buf)
    if geom is None or geom.kind not in (3, 6):
        return None
    polygons = [geom.data] if geom.kind == 3 else [p.data for p in geom.data]
    total = 0.0
    for rings in polygons:
        if not rings:
            continue
        total += ring_area(rings[0]) - sum(ring_area(r) for r in rings[1:])
    return total
