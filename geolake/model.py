"""Core vocabulary: regions, datasets, releases and the naming rules for paths and tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Release read when the caller names none, and the one before it.
DEFAULT_RELEASE = "2025-01-22.0"
PREVIOUS_RELEASE = "2024-12-18.0"

DEFAULT_DATABASE = "maps_canada"


@dataclass(frozen=True)
class Region:
    """An axis-aligned box in WGS-84 degrees: (min_lon, min_lat, max_lon, max_lat).

    A region must have finite, non-NULL bounds with min <= max on both axes; a
    degenerate box (min == max) is allowed. Boxes crossing the antimeridian are
    not supported as regions.
    """

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self) -> None:
        bounds = (self.min_lon, self.min_lat, self.max_lon, self.max_lat)
        for value in bounds:
            if value is None or (isinstance(value, float) and math.isnan(value)):
                raise ValueError(f"region bound is NULL or NaN: {bounds}")
        if self.min_lon > self.max_lon or self.min_lat > self.max_lat:
            raise ValueError(f"region is inverted (min > max): {bounds}")

    def as_tuple(self) -> tuple[float, float, float, float]:
        return (self.min_lon, self.min_lat, self.max_lon, self.max_lat)


# The default extraction box, covering Canada.
CANADA = Region(-141.0, 41.7, -52.6, 83.1)
DEFAULT_REGION = CANADA

# A rough outline of the same country within that box.
CANADA_OUTLINE = "POLYGON ((-141 60, -123 49, -95 49, -83 42, -66 43.5, -52.6 47, -62 83, -90 83, -141 69.7, -141 60))"


@dataclass(frozen=True)
class Dataset:
    """A (theme, type) pair such as places/place; one table and one extract each."""

    theme: str
    type: str

    def __post_init__(self) -> None:
        if not self.theme or not self.type:
            raise ValueError(f"dataset needs both a theme and a type: {self.theme!r}/{self.type!r}")
        for part in (self.theme, self.type):
            if "/" in part or ":" in part or part.strip() != part:
                raise ValueError(f"invalid dataset name part: {part!r}")

    @property
    def name(self) -> str:
        """Table and file stem, e.g. ``places_place``."""
        return f"{self.theme}_{self.type}"

    @classmethod
    def parse(cls, text: str) -> Dataset:
        """Parse ``theme:type`` or ``theme/type``; raise ValueError when the type is missing."""
        for sep in (":", "/"):
            if sep in text:
                theme, _, type_ = text.partition(sep)
                return cls(theme.strip(), type_.strip())
        raise ValueError(f"dataset {text!r} must be written as theme:type")


PLACES = Dataset("places", "place")
BUILDINGS = Dataset("buildings", "building")
ADMINS = Dataset("admins", "administrative_boundary")

# Datasets processed when the caller passes an empty list, in processing order.
DEFAULT_DATASETS: tuple[Dataset, ...] = (PLACES, BUILDINGS, ADMINS)


def resolve_datasets(datasets) -> tuple[Dataset, ...]:
    """Validate a dataset list up front; an empty or missing list means the defaults."""
    if not datasets:
        return DEFAULT_DATASETS
    resolved = []
    for item in datasets:
        if isinstance(item, Dataset):
            resolved.append(item)
        elif isinstance(item, str):
            resolved.append(Dataset.parse(item))
        else:
            theme, type_ = item
            resolved.append(Dataset(theme, type_))
    return tuple(resolved)


def join_path(root: str, *parts: str) -> str:
    """Join path segments with single slashes, keeping the root's scheme intact."""
    out = root.rstrip("/")
    for part in parts:
        part = part.strip("/")
        if part:
            out = f"{out}/{part}"
    return out


def extract_path(out_dir: str, dataset: Dataset) -> str:
    """Where the extract of ``dataset`` is written: ``{out_dir}/{theme}_{type}.parquet``."""
    return f"{out_dir.rstrip('/')}/{dataset.name}.parquet"


def publish_uri(root: str, prefix: str, name: str) -> str:
    """Destination of a published file: root, then the prefix without outer slashes, then name."""
    return join_path(root, prefix.strip("/"), name)


def quote(name: str) -> str:
    """An SQL identifier in backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """An SQL string in single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    """A table's full name; dots in ``database`` part the catalog from the namespace."""
    return ".".join(quote(part) for part in database.split(".")) + "." + quote(table)
