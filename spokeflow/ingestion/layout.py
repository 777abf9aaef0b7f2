"""Map the fields of a table's records to columns, and their arrays to child tables."""

import json
import re
from collections.abc import Collection, Iterable
from dataclasses import replace
from itertools import count

from spokeflow.ingestion.fields import Field, Path
from spokeflow.sinks.store import Snapshot
from spokeflow.sinks.table import Table

# A child row inherits whichever of these key columns its parent has, followed by its own position in the record.
PARENT_KEY = ("doc_id", "record_index", "station_id", "ingested_at", "fetched_at")
POSITION_COLUMNS = ("element", "list_index")


class Layout:
    """Assigned column and child table names, kept in the store's notes so they commit with the rows that use them.

    - A nested object field is flattened to `parent__child`, and a scalar array element is named `value`.
    - A column's type never changes. Values of another kind go to a sibling column such as `capacity__as_string`,
      so existing files never need rewriting.
    - An array becomes the child table `<table>__<field>`.
    """

    def __init__(self, snapshot: Snapshot, table: Table):
        self.table = table
        metadata = snapshot.notes.setdefault(
            f"layout_of_{table.name}", {"columns": {}, "children": {}}
        )
        self._columns: dict[str, str] = metadata["columns"]
        self._children: dict[str, str] = metadata["children"]

    def columns(self, element_path: Path = ()) -> dict[Field, str]:
        """Return the field-to-column mapping for the table, or for the child table at `element_path` if given."""
        entries = ((*json.loads(key), name) for key, name in self._columns.items())
        matching = (
            (path, kind, name)
            for path, kind, name in entries
            if _enclosing_list_path(tuple(path)) == element_path
        )
        return {
            Field(tuple(path[len(element_path) :]), kind): name
            for path, kind, name in matching
        }

    def children(self) -> dict[Path, Table]:
        """Return the child tables keyed by element path. They inherit the parent's date partitioning, if any."""
        return {
            tuple(json.loads(key)): replace(self.table, name=name)
            for key, name in self._children.items()
        }

    def child_name(self, element_path: Path) -> str:
        """Return the unsanitized child table name. An array nested directly inside another is named `list`."""
        segment_pairs = zip(("", *element_path), element_path)
        names = (
            "list" if segment is None else segment
            for prev, segment in segment_pairs
            if segment is not None or prev is None
        )
        return "__".join([self.table.name, *names])

    def add(
        self,
        fields: Iterable[Field],
        declared: Collection[str],
        reserved: Collection[str],
    ) -> None:
        """Assign names to new fields. `declared` fields already have columns, but their arrays need child tables."""
        system_columns = {
            "write",
            *([self.table.day_column] if self.table.day_of else []),
        }
        used_names: dict[Path, set[str]] = {}
        for field in fields:
            table_path = _enclosing_list_path(field.path)
            element_path = (*field.path, None)
            if field.kind == "array" and json.dumps(element_path) not in self._children:
                name = _resolve_name_collision(
                    _sanitize_name(self.child_name(element_path)),
                    "list",
                    self._children.values(),
                )
                self._children[json.dumps(element_path)] = name
            needs_column = (
                field.kind != "array" if table_path else field.path[0] not in declared
            )
            if needs_column and json.dumps(field) not in self._columns:
                if table_path not in used_names:
                    base_columns = (
                        (*PARENT_KEY, *POSITION_COLUMNS)
                        if table_path
                        else (*declared, *reserved)
                    )
                    used_names[table_path] = {
                        *system_columns,
                        *base_columns,
                        *self.columns(table_path).values(),
                    }
                name = _resolve_name_collision(
                    _sanitize_name("__".join(field.path[len(table_path) :])),
                    field.kind,
                    used_names[table_path],
                )
                self._columns[json.dumps(field)] = name
                used_names[table_path].add(name)


def _enclosing_list_path(path: Path) -> Path:
    """Return the element path of the innermost enclosing array, or an empty path if there is none."""
    return path[: len(path) - path[::-1].index(None)] if None in path else ()


def _sanitize_name(name: str) -> str:
    return re.sub(r"[^a-z0-9_]+", "_", name.lower()).strip("_")[:200] or "value"


def _resolve_name_collision(name: str, kind: str, used_names: Collection[str]) -> str:
    candidates = (
        f"{name}__as_{kind}" + (f"_{suffix}" if suffix > 1 else "")
        for suffix in count(1)
    )
    return (
        next(candidate for candidate in candidates if candidate not in used_names)
        if name in used_names
        else name
    )
