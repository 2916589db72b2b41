"""Second chance for quarantined records after the field rules have changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import records as R
from tarmac.operators.upsert import replace_rows, to_table_rows
from tarmac.plans.ingest import batch_changes
from tarmac.session import materialize, run_folder
from tarmac.sources.tables import read_spec, read_table
from tarmac.sources.topic import MESSAGE_ORDER
from tarmac.spec import RecordSpec


@dataclass(frozen=True)
class Replay:
    """What a replay leaves: the table, the messages still rejected with their current reasons,
    and the message that each table row was last written from."""

    table: DataFrame
    quarantine: DataFrame
    origins: DataFrame


def replay_quarantine(quarantined: DataFrame, table: DataFrame, origins: DataFrame, spec: RecordSpec) -> Replay:
    """Check quarantined messages against ``spec`` and upsert the last passing record per key.

    A row of the table that a later message wrote stays; one of unknown origin is replaced.
    Replaying what a replay left changes nothing."""
    key = spec.key
    messages = quarantined.select(*MESSAGE_ORDER, F.encode("payload", "UTF-8").alias("value"))
    checked = R.check(R.decode(messages, spec), spec)
    rejects = (R.reject_rows(checked, spec).groupBy("partition", "offset")
               .agg(*[F.any_value(c).alias(c) for c in ("batch_id", "value_text", "errors")])
               .select(*MESSAGE_ORDER, F.col("value_text").alias("payload"), "errors"))

    place = F.struct(*MESSAGE_ORDER)
    written = table.select(key).join(origins.select(key, place.alias("_written")), key)
    passing = batch_changes(checked, spec).withColumn("_place", place).join(written, key, "left")
    changes = materialize(passing.where("_written is null or _place >= _written").drop("_place", "_written"))
    return Replay(replace_rows(table.select(*spec.table_columns), to_table_rows(changes, spec), key), rejects,
                  replace_rows(origins.select(key, *MESSAGE_ORDER), changes, key))


def quarantine_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lookup table after running the quarantined records through the current field rules.

    The remaining quarantine and the new origins are written to ``out_dir`` as ``quarantine``
    and ``origins``, for the next replay to start from."""
    replay = replay_quarantine(*[read_table(spark, tables_dir, name) for name in
                                 ("quarantined_messages", "airport_lookup", "lookup_origins")],
                               read_spec(spark, tables_dir))
    out_dir = out_dir or run_folder(spark, "replay")
    replay.quarantine.write.parquet(f"{out_dir}/quarantine")
    replay.origins.write.parquet(f"{out_dir}/origins")
    return replay.table
