"""Repairs after faulty or competing producers: withdraw a run, settle versions by majority,
and find the airports that records without an id belong to."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import cut_to_width
from tarmac.operators.upsert import replace_rows, to_table_rows, upsert
from tarmac.plans.feed import TopicFeed
from tarmac.plans.ingest import ingested_table
from tarmac.session import materialize, run_folder
from tarmac.sources.tables import read_table
from tarmac.sources.topic import MESSAGE_ID, MESSAGE_ORDER, one_per_message

DAY = (datetime(2026, 3, 15, tzinfo=timezone.utc), datetime(2026, 3, 16, tzinfo=timezone.utc))


def apply_corrections(table: DataFrame, corrections: DataFrame, key: str) -> DataFrame:
    """The table without the rows marked ``delete`` and with those marked ``restore`` in place."""
    kept = table.join(corrections.where("action = 'delete'").select(key), key, "left_anti")
    return replace_rows(kept.select(*table.columns), corrections.where("action = 'restore'"), key)


def withdraw_producer_run(spark: SparkSession, tables_dir: str, period: tuple[datetime, datetime] = DAY,
                          out_dir: str | None = None) -> DataFrame:
    """Corrections that leave the ingested table as if the messages stamped within ``period`` (its
    end excluded) had never been sent: airports to delete, and rows to restore from the last
    record outside the period or from the table before the ingest.

    The corrected table is written to ``out_dir`` as ``airport_lookup``. One pass over the topic
    finds each airport's last record with and without the period; only these are compared."""
    feed = TopicFeed(spark, tables_dir)
    spec, key = feed.spec, feed.spec.key
    columns = [c for c in spec.table_columns if c != key]
    start, end = map(F.lit, period)
    within = (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    records = to_table_rows(feed.arrivals.where("rules_ok and widths_ok"), spec, *MESSAGE_ORDER, within.alias("within"))
    record = F.struct(*MESSAGE_ORDER, "within", *columns)
    last = materialize(records.groupBy(key).agg(F.max(record).alias("written"), F.max(F.when(~F.col("within"), record)).alias("left")))

    before = read_table(spark, tables_dir, "airport_lookup").select(*spec.table_columns)
    written, left = F.col("written"), F.col("left")
    old = before.select(key, F.struct(*columns).alias("old"))
    of = {name: F.struct(*[F.col(name)[c].alias(c) for c in columns]) for name in ("written", "left")}
    touched = (last.where(written["within"]).join(old, key, "left")
               .select(key, of["written"].alias("current"), F.when(left.isNotNull(), of["left"]).otherwise(F.col("old")).alias("target")))
    differs = F.col("target").isNull()
    for c in columns:
        differs = differs | ~F.col("current")[c].eqNullSafe(F.col("target")[c])
    action = F.when(F.col("target").isNull(), "delete").otherwise("restore")
    corrections = materialize(touched.where(differs).select(key, action.alias("action"), *[F.col("target")[c].alias(c) for c in columns]))

    current = upsert(before, last.select(key, *[written[c].alias(c) for c in columns]), key)
    apply_corrections(current, corrections, key).write.parquet(f"{out_dir or run_folder(spark, 'withdrawal')}/airport_lookup")
    return corrections


def consensus_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport the values that most of its writable records carry, ties going to the value seen
    last, and ``outvoted``, the columns in which its last record lost. Coordinates are voted on as a pair.

    Equal records are counted before votes are dealt out by column, and votes are combined in
    the tasks that cast them, so an airport with a third of all records is not a heavy group."""
    feed = TopicFeed(spark, tables_dir)
    spec, key = feed.spec, feed.spec.key
    types = {r.column_name: r.data_type for r in spec.typed if r.column_name != key}
    widths = {r.column_name: r.max_width for r in spec.typed}
    ballots = [[c] for c in types if c not in ("latitude", "longitude")] + [["latitude", "longitude"]]
    values = [cut_to_width(F.col(c), widths[c]).alias(c) if t == "string" else F.col(c) for c, t in types.items()]
    versions = (feed.valid.select(key, *MESSAGE_ORDER, *values).groupBy(key, *types)
                .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*MESSAGE_ORDER)).alias("latest")))

    schema = versions.schema
    def vote(ballot: list[str]) -> Column:
        """All columns, NULL but for those of the ballot."""
        return F.struct(F.lit(ballot[0]).alias("ballot"),
                        *[(F.col(c) if c in ballot else F.lit(None).cast(schema[c].dataType)).alias(c) for c in types])

    votes = (versions.select(key, "n", "latest", F.explode(F.array(*map(vote, ballots))).alias("vote"))
             .select(key, "n", "latest", "vote.*").groupBy(key, "ballot", *types)
             .agg(F.sum("n").alias("n"), F.max("latest").alias("latest")))
    value = F.struct(*types)
    settled = (votes.groupBy(key, "ballot")
               .agg(F.max(F.struct("n", "latest", value.alias("value"))).value.alias("most"),
                    F.max(F.struct("latest", value.alias("value"))).value.alias("last"), F.sum("n").alias("records")))
    ballot_of = {c: b[0] for b in ballots for c in b}
    picked = settled.groupBy(key).agg(
        *[F.max(F.when(F.col("ballot") == b, F.col("most")[c])).alias(c) for c, b in ballot_of.items()],
        F.max("records").alias("records"),
        *[F.bool_or((F.col("ballot") == b) & ~F.col("most")[c].eqNullSafe(F.col("last")[c])).alias(f"_{c}") for c, b in ballot_of.items()])
    outvoted = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in types]))
    return picked.select(key, *types, "records", outvoted.alias("outvoted"))


def _comparable(text: Column) -> Column:
    """Text without outer white space and in lower case; NULL where it stands for no value."""
    bare = F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    return F.when(~bare.isin("", "\\n"), bare)


def match_records_without_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each message whose record names no readable airport id: how many airports of the ingested
    table share its ICAO code and city, and the airport's id if it is the only one.

    The table is counted per code and city first, so the join never multiplies rows. Records
    without a code or city get a key of their own, which matches nothing and spreads them."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    code, city = _comparable(F.col("icao")), _comparable(F.col("city"))
    airports = (ingested_table(spark, tables_dir).select(key, code.alias("code"), city.alias("place")).where("code is not null and place is not null")
                .groupBy("code", "place").agg(F.count(F.lit(1)).alias("found"), F.min(key).alias("only")))
    nameless = one_per_message(feed.arrivals.where(F.col("parsed") & F.col(key).isNull())
                               .select(*MESSAGE_ID, code.alias("code"), city.alias("place")))
    usable = F.col("code").isNotNull() & F.col("place").isNotNull()
    keyed = nameless.select("partition", "offset", F.when(usable, F.col("code")).otherwise("").alias("code"),
                            F.when(usable, F.col("place")).otherwise(F.concat_ws(":", "partition", "offset")).alias("place"))
    return (keyed.join(airports, ["code", "place"], "left")
            .select("partition", "offset", F.coalesce("found", F.lit(0)).cast("long").alias("candidates"),
                    F.when(F.col("found") == 1, F.col("only")).alias(key)))
