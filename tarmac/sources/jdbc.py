"""A keyed table in a SQL database, written one set-based merge per batch.

Each batch's changes are staged by Spark's JDBC writer (in parallel from the executors)
into a staging table, then one ``MERGE`` statement applies them by key and the staging
table is dropped, all in one transaction opened on the driver, which sends only SQL text.
Write errors propagate, so the calling micro-batch fails and is replayed, never skipped;
replaying a merge of the same rows leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.spec import RecordSpec

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION", "string": "VARCHAR(32672)"}


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class JdbcLookupTable:
    def __init__(self, spark: SparkSession, url: str, table: str, spec: RecordSpec,
                 properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.spec = spec
        self.properties = dict(properties or {})

    # -- SQL over one connection ----------------------------------------------------------
    def _connect(self):
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, statements: list[str]) -> None:
        """Run the statements in one transaction; roll back and raise on any error."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def exists(self) -> bool:
        conn = self._connect()
        try:
            meta = conn.getMetaData()
            for name in {self.table, self.table.upper(), self.table.lower()}:
                rs = meta.getTables(None, None, name, None)
                found = rs.next()
                rs.close()
                if found:
                    return True
            return False
        finally:
            conn.close()

    # -- table shape ------------------------------------------------------------------------
    def column_types(self) -> dict[str, str]:
        out = {}
        for r in self.spec.table_fields:
            if r.data_type == "string" and r.max_width:
                out[r.column_name] = f"VARCHAR({r.max_width})"
            else:
                out[r.column_name] = _SQL_TYPES[self.spec.table_type(r).simpleString()]
        return out

    def bootstrap(self, initial: DataFrame | None = None) -> None:
        """Create the keyed table when missing (declared widths, primary key) and load the
        initial rows into it; an existing table is left as it is."""
        if self.exists():
            return
        cols = ", ".join(f"{_q(c)} {t}" for c, t in self.column_types().items())
        create = f"CREATE TABLE {self.table} ({cols}, PRIMARY KEY ({_q(self.spec.key)}))"
        if initial is None:
            self.execute([create])
            return
        stage = f"{self.table}_stage_initial"
        self._stage(initial, stage)
        names = ", ".join(_q(c) for c in self.spec.table_columns)
        values = ", ".join(self._staged(c) for c in self.spec.table_columns)
        self.execute([create, f"INSERT INTO {self.table} ({names}) SELECT {values} FROM {stage} s",
                      f"DROP TABLE {stage}"])

    def _stage(self, df: DataFrame, table: str) -> None:
        """Write rows to a staging table from the executors (the writer picks its types)."""
        df.select(*self.spec.table_columns).write.jdbc(self.url, table, mode="overwrite",
                                                        properties=dict(self.properties))

    def _staged(self, column: str) -> str:
        """A staged column ready for assignment. Derby stages text as CLOB, which must be
        cast to VARCHAR first; the cast is to the widest VARCHAR so that the assignment to
        the declared width, not the cast, applies the width rule (an explicit cast would
        cut silently, the assignment fails on anything but trailing blanks)."""
        t = self.column_types()[column]
        if self.url.startswith("jdbc:derby:") and t.startswith("VARCHAR"):
            return f"CAST(s.{_q(column)} AS VARCHAR(32672))"
        return f"s.{_q(column)}"

    # -- the merge ---------------------------------------------------------------------------
    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Stage the batch's changed rows and merge them by key in one transaction."""
        stage = f"{self.table}_stage_{batch_id}"
        self._stage(changes, stage)
        key = _q(self.spec.key)
        cols = self.spec.table_columns
        sets = ", ".join(f"{_q(c)} = {self._staged(c)}" for c in cols if c != self.spec.key)
        names = ", ".join(_q(c) for c in cols)
        values = ", ".join(self._staged(c) for c in cols)
        self.execute([
            f"MERGE INTO {self.table} t USING {stage} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})",
            f"DROP TABLE {stage}",
        ])

    def read(self, partitions: int = 1) -> DataFrame:
        """The table read back; with ``partitions`` > 1 the read is split on key ranges."""
        props = dict(self.properties)
        if partitions <= 1:
            return self.spark.read.jdbc(self.url, self.table, properties=props)
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT MIN({_q(self.spec.key)}) AS lo, MAX({_q(self.spec.key)}) AS hi "
                      f"FROM {self.table}) b", properties=props).first()
        lo, hi = (None, None) if bounds is None else (bounds[0], bounds[1])
        if lo is None:
            return self.spark.read.jdbc(self.url, self.table, properties=props)
        return self.spark.read.jdbc(self.url, self.table, column=self.spec.key, lowerBound=lo,
                                    upperBound=hi + 1, numPartitions=partitions, properties=props)
