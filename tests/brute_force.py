"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Hashable, Iterable
from dataclasses import dataclass

from platbook.records import RECORD_TABLES
from platbook.sources.layout import NULL_TOKENS
from tests.odd_records import member_name
from tests.support import run_sql


@dataclass
class Line:
    """A parsed line from an archive member. ``kind`` is blank, malformed, short or full."""

    archive: str
    table: str
    number: int
    kind: str
    values: dict

    @property
    def is_record(self) -> bool:
        return self.kind in ("short", "full")


def read_delivery(data_dir: str) -> tuple[dict[str, set[str] | None], list[Line]]:
    """Return the table names in each archive of a data folder (None if unreadable) and all parsed lines."""
    schemas = defaultdict(dict)
    for field in run_sql("FROM field_layout ORDER BY ordinal", data_dir).to_pylist():
        schemas[field["family"], field["table_name"]][field["field_name"]] = field[
            "date_type"
        ]
    tables_by_archive, lines = {}, []
    for row in run_sql(
        "FROM bulk_archives ORDER BY archive_name", data_dir
    ).to_pylist():
        name, members = row["archive_name"], _unzip(row["archive_bytes"])
        tables = [
            table
            for table in RECORD_TABLES.values()
            if member_name(table.name) in (members or {})
        ]
        tables_by_archive[name] = (
            None if members is None else {table.name for table in tables}
        )
        for table in tables:
            for line_no, raw_line in enumerate(
                io.BytesIO(members[member_name(table.name)]), 1
            ):
                text = raw_line.decode("latin-1").removesuffix("\n")
                lines.append(
                    Line(
                        name,
                        table.name,
                        line_no,
                        *parse_line(text, schemas[table.family, f"ut{table.stem}"]),
                    )
                )
    return tables_by_archive, lines


def parse_line(text: str | None, declared_types: dict[str, str]) -> tuple[str, dict]:
    """Parse a pipe-delimited line and return its kind and its values by field name."""
    text = (text or "").removesuffix("\r")
    if not text.strip(" "):
        return "blank", {}
    parts = text.split("|")
    values = dict.fromkeys(declared_types) | {
        name: part
        for name, part in zip(declared_types, parts)
        if part not in NULL_TOKENS
    }
    integers = {
        name: value
        for name, value in values.items()
        if value and declared_types[name] == "smallint"
    }
    if len(parts) > len(values) or not all(
        re.fullmatch("[+-]?[0-9]{1,18}", value) for value in integers.values()
    ):
        return "malformed", values
    return "short" if len(parts) < len(values) else "full", values | {
        name: int(integers[name]) for name in integers
    }


def components(groups: Iterable[Iterable[Hashable]]) -> dict[Hashable, frozenset]:
    """Map each member to its connected component, treating members of the same group as connected."""
    component_by_member = {}
    for group in groups:
        merged = frozenset().union(
            *(component_by_member.get(member, {member}) for member in group)
        )
        component_by_member |= dict.fromkeys(merged, merged)
    return component_by_member


def metres_between(point_a: tuple[float, float], point_b: tuple[float, float]) -> int:
    """Return the great-circle distance to the nearest metre, computed from the chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return math.floor(
        2
        * 6_371_000
        * math.asin(
            min(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2, 1)
        )
        + 0.5
    )


def dbscan(
    points: dict[str, tuple[float, float]], radius_m: int, min_neighbours: int
) -> list[tuple]:
    """Run DBSCAN and return each point's id, kind (core, border or noise) and cluster id."""
    neighbours = {
        a: {b for b in points if metres_between(points[a], points[b]) <= radius_m}
        for a in points
    }
    cores = {name for name in points if len(neighbours[name]) > min_neighbours}
    cluster_ids = {
        core: min(group)
        for core, group in components(
            neighbours[core] & cores for core in cores
        ).items()
    }
    kinds = {
        name: (
            "core"
            if name in cores
            else "border" if neighbours[name] & cores else "noise"
        )
        for name in points
    }
    return [
        (
            name,
            kinds[name],
            min((cluster_ids[core] for core in neighbours[name] & cores), default=None),
        )
        for name in points
    ]


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current = [i]
        for j, target_char in enumerate(target):
            current.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def _unzip(content: bytes | None) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
