"""The declared record spec.

One spec replaces three hand-kept schemas (wire JSON, validation rules, table DDL).
It is read from a ``field_rules`` table (one row per declared field, a bounded
table) or taken from the :func:`RecordSpec.airports` preset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldRule:
    position: int
    wire_name: str | None
    column_name: str | None
    data_type: str | None
    required: bool
    allow_empty: bool
    is_key: bool
    max_width: int | None


_TABLE_TYPES = {"int": T.IntegerType(), "float": T.DoubleType(), "string": T.StringType()}
_RECORD_TYPES = {"int": T.IntegerType(), "float": T.DoubleType(), "string": T.StringType()}


@dataclass(frozen=True)
class RecordSpec:
    rules: tuple[FieldRule, ...]

    def __post_init__(self):
        object.__setattr__(self, "rules", tuple(sorted(self.rules, key=lambda r: r.position)))

    # -- views over the rules ------------------------------------------------
    @property
    def wire_names(self) -> list[str]:
        """Wire (JSON key / CSV header) names in declared order."""
        return [r.wire_name for r in self.rules if r.wire_name is not None]

    @property
    def typed(self) -> list[FieldRule]:
        """Fields that arrive on the wire and are kept as typed record columns."""
        return [r for r in self.rules if r.wire_name is not None and r.column_name is not None
                and r.data_type is not None]

    @property
    def typed_columns(self) -> list[str]:
        return [r.column_name for r in self.typed]

    @property
    def table_fields(self) -> list[FieldRule]:
        """Columns of the keyed table: typed wire columns in position order, with columns
        that no wire field carries placed where the dropped wire fields stood (at the end
        when nothing is dropped)."""
        wire = [r for r in self.rules if r.column_name is not None and r.wire_name is not None]
        extra = [r for r in self.rules if r.column_name is not None and r.wire_name is None]
        dropped = [r.position for r in self.rules if r.wire_name is not None and r.column_name is None]
        if not dropped:
            return wire + extra
        before = [r for r in wire if r.position < min(dropped)]
        after = [r for r in wire if r.position > min(dropped)]
        return before + extra + after

    @property
    def table_columns(self) -> list[str]:
        return [r.column_name for r in self.table_fields]

    @property
    def key(self) -> str:
        keys = [r.column_name for r in self.rules if r.is_key]
        if len(keys) != 1:
            raise ValueError(f"expected exactly one key column, found {keys}")
        return keys[0]

    @property
    def numeric(self) -> list[FieldRule]:
        return [r for r in self.typed if r.data_type in ("int", "float")]

    def rule(self, column_name: str) -> FieldRule:
        for r in self.rules:
            if r.column_name == column_name:
                return r
        raise KeyError(column_name)

    def record_type(self, r: FieldRule) -> T.DataType:
        return _RECORD_TYPES[r.data_type]

    def table_type(self, r: FieldRule) -> T.DataType:
        if r.is_key and r.data_type == "int":
            return T.LongType()
        return _TABLE_TYPES[r.data_type or "string"]

    def table_schema(self) -> T.StructType:
        return T.StructType([T.StructField(r.column_name, self.table_type(r), not r.is_key)
                             for r in self.table_fields])

    def table_ddl(self) -> str:
        """Column list for ``CREATE TABLE``; widths are kept as ``VARCHAR(n)`` in SQL
        databases and recorded as column comments in Spark catalogs."""
        parts = []
        for r in self.table_fields:
            t = self.table_type(r).simpleString().upper()
            note = f" COMMENT 'max width {r.max_width}'" if r.max_width else ""
            parts.append(f"`{r.column_name}` {t}{' NOT NULL' if r.is_key else ''}{note}")
        return ", ".join(parts)

    # -- constructors ----------------------------------------------------------
    @classmethod
    def from_rules(cls, rules_df: DataFrame) -> "RecordSpec":
        """Build the spec from a ``field_rules`` DataFrame. The table declares one row per
        field, so collecting it is bounded by the schema, not by the data."""
        rows = rules_df.select("position", "wire_name", "column_name", "data_type", "required",
                               "allow_empty", "is_key", "max_width").collect()
        return cls(tuple(FieldRule(int(r.position), r.wire_name, r.column_name, r.data_type,
                                   bool(r.required), bool(r.allow_empty), bool(r.is_key),
                                   None if r.max_width is None else int(r.max_width))
                         for r in rows))

    @classmethod
    def airports(cls) -> "RecordSpec":
        """The airport record as published: 14 wire fields, 12 typed columns, 13 table columns.

        Rows: (position, wire name, column name, data type, required, allow_empty, is_key, max width).
        """
        rows = [
            (1, "Airport ID", "airport_id", "int", True, True, True, None),
            (2, "Name", "name", "string", True, False, False, 255),
            (3, "City", "city", "string", False, True, False, 255),
            (4, "Country", "country", "string", False, True, False, 255),
            (5, "IATA", "iata", "string", False, True, False, 10),
            (6, "ICAO", "icao", "string", False, True, False, 10),
            (7, "Latitude", "latitude", "float", False, True, False, None),
            (8, "Longitude", "longitude", "float", False, True, False, None),
            (9, "Altitude", "altitude", "int", False, True, False, None),
            (10, "Timezone", "timezone", "string", False, True, False, 50),
            (11, "DST", "dst", "string", False, True, False, 10),
            (12, "Database Timezone", None, None, False, True, False, None),
            (13, "Type", None, None, False, True, False, None),
            (14, "Source", "source", "string", False, True, False, 255),
            (15, None, "database_timezone_type", "string", False, True, False, 50),
        ]
        return cls(tuple(FieldRule(*r) for r in rows))


def wire_column(name: str) -> str:
    """Snake-case output name for a wire field (``Database Timezone`` -> ``database_timezone``)."""
    return name.strip().lower().replace(" ", "_")
