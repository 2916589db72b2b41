"""Create the lookup database and keyed table when missing; repeatable.

The table is declared from the record spec with ``VARCHAR(n)`` text columns, so Spark
enforces the declared widths on every write (trailing spaces beyond the limit are cut,
longer texts fail). Each data folder gets its own database, so jobs over different folders
in one session never share a table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import read_spec, table_path
from tarmac.spec import RecordSpec

TABLE = "airports_lookup"


def lookup_database(location: str, prefix: str = "airports_db") -> str:
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:10]
    return f"{prefix}_{digest}"


def table_ddl(spec: RecordSpec) -> str:
    parts = []
    for r in spec.table_fields:
        if r.data_type == "string" and r.max_width:
            t = f"VARCHAR({r.max_width})"
        else:
            t = spec.table_type(r).simpleString().upper()
        parts.append(f"`{r.column_name}` {t}")
    return ", ".join(parts)


def ensure_lookup_table(spark: SparkSession, spec: RecordSpec, location: str | None = None,
                        database: str | None = None, table: str = TABLE) -> str:
    """Create the database and the table if missing and return the table's name. An
    existing table is left exactly as it is."""
    if location is None:
        from tarmac.session import state_root
        location = f"{state_root(spark)}/tarmac/warehouse/{table}"
    database = database or lookup_database(location)
    from tarmac.session import state_root
    try:
        db_location = f" LOCATION '{state_root(spark)}/tarmac/warehouse/{database}.db'"
    except RuntimeError:      # no shared folder set: the catalog's default warehouse
        db_location = ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{db_location}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({table_ddl(spec)}) USING parquet "
              f"LOCATION '{location}'")
    return name


def bootstrap_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the keyed table over the folder's ``airport_lookup`` and return its rows."""
    spec = read_spec(spark, tables_dir)
    name = ensure_lookup_table(spark, spec, location=table_path(tables_dir, "airport_lookup"))
    return spark.table(name).select(*spec.table_columns)
