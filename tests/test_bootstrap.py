"""Catalog bootstrap: created when missing, left alone when present."""

from comparison import rows

from tarmac.plans import bootstrap
from tarmac.sources.tables import table_path
from tarmac.spec import RecordSpec


def test_bootstrap_is_repeatable(spark, sf001):
    first = bootstrap.bootstrap_lookup_table(spark, sf001)
    assert first.columns == RecordSpec.airports().table_columns
    again = bootstrap.bootstrap_lookup_table(spark, sf001)
    assert rows(first) == rows(again) == rows(spark.read.parquet(table_path(sf001, "airport_lookup")))


def test_new_table_is_empty_and_enforces_widths(spark, tmp_path):
    spec = RecordSpec.airports()
    name = bootstrap.ensure_lookup_table(spark, spec, location=str(tmp_path / "t"))
    assert spark.table(name).count() == 0
    types = {f.name: f.dataType.simpleString() for f in spark.table(name).schema.fields}
    assert types["airport_id"] == "bigint" and types["latitude"] == "double"
    row = [(1, "x" * 256, "c", "k", "i", "o", 1.0, 2.0, 3, "t", "d", None, "s")]
    df = spark.createDataFrame(row, spark.table(name).schema)
    try:
        df.write.insertInto(name)
        raised = False
    except Exception:
        raised = True
    assert raised
    fits = [(1, "x" * 255 + "   ", "c", "k", "i", "o", 1.0, 2.0, 3, "t", "d", None, "s")]
    spark.createDataFrame(fits, spark.table(name).schema).write.insertInto(name)
    assert [len(r.name) for r in spark.table(name).collect()] == [255]
