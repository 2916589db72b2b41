"""Exact duplicates, found by a stream that remembers every text's digest.

Each document enters a stateful streaming aggregation as a fingerprint row: the SHA-256 digest
of its normalised text, its length and its id. The state is keyed by digest, kept on disk by
the RocksDB state store and never expires; it holds how many texts had the digest and which
row stays. Where a digest was seen before, the full texts are compared, so that texts which
merely share a digest are told apart. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import run_folder, saved, settings
from tarmac.sources.tables import read_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # else every partition's store stays on the executor's disk
}

#: Lets a join drop rows without a partner before they are shuffled, whatever the table's size.
FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; NULL counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\v\f\r", F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _row_that_stays() -> Column:
    """The longest original text, then the smallest id; rows without an id come last."""
    return F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))


def _seen_more_than_once(prints: DataFrame) -> DataFrame:
    """``(digest, group_size, keep_id)`` of every digest with several rows, out of the stream's state."""
    spark = prints.sparkSession
    folder = run_folder(spark, "exact")
    prints.write.parquet(f"{folder}/fingerprints")
    written: list[str] = []

    def store(groups: DataFrame, batch_id: int) -> None:
        path = f"{folder}/groups/{batch_id}"
        groups.where("group_size > 1").write.mode("overwrite").parquet(path)
        written.append(path)

    with settings(spark, STATE_SETTINGS):
        groups = (spark.readStream.schema(prints.schema).parquet(f"{folder}/fingerprints")
                  .groupBy("digest").agg(F.count("*").alias("group_size"), _row_that_stays().alias("stays"))
                  .select("digest", "group_size", F.col("stays.doc_id").alias("keep_id")))
        (groups.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
         .trigger(availableNow=True).foreachBatch(store).start().awaitTermination())
    schema = groups.schema
    found = spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
    if len(written) > 1:  # a digest that grew over several micro-batches was written each time
        found = found.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max_by("keep_id", "group_size").alias("keep_id"))
    return found


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (the id of the row that stays of its group of
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal if they are the same once ASCII white space is deleted; NULL counts as
    empty. Of equal texts the longest original stays, then the smallest id. Rows that share
    the id that stays are all kept; a NULL id stays only where the group has no other. Other
    columns are ignored. An empty table gives an empty result."""
    spark = docs.sparkSession
    text = without_white_space(F.col(text_column))
    texts = docs.select(F.col(id_column).alias("doc_id"), text.alias("body"), F.char_length(F.coalesce(F.col(text_column), F.lit(""))).alias("n_chars"))
    sha = [] if digest is sha256 else [sha256(F.col("body")).alias("text_sha256")]
    prints = saved(texts.select("doc_id", "n_chars", digest(F.col("body")).alias("digest"), *sha), "exact")
    groups = saved(_seen_more_than_once(prints.select("doc_id", "n_chars", "digest")), "exact")

    hits = saved(prints.join(groups, "digest").select("doc_id", "digest"), "exact")
    with settings(spark, FILTER_SETTINGS):
        again = texts.join(hits.where("digest is not null").distinct(), texts.doc_id.eqNullSafe(hits.doc_id)).select(texts.doc_id, "n_chars", "body", "digest")
        again = again.where(digest(F.col("body")) == F.col("digest"))
        compared = saved(again.groupBy("digest").agg((F.min("body") == F.max("body")).alias("equal")), "exact")
    result = _verdicts(prints.join(groups, "digest", "left"), "text_sha256" if sha else "digest")
    collided = compared.where("not equal").select("digest")
    if collided.isEmpty():
        return result

    apart = again.join(collided, "digest").groupBy("body").agg(F.count("*").alias("group_size"), _row_that_stays().alias("stays"))
    apart = apart.select("body", "group_size", F.col("stays.doc_id").alias("keep_id"))
    told_apart = again.join(collided, "digest").withColumn("text_sha256", sha256(F.col("body"))).join(apart, "body")
    agreed = prints.join(groups, "digest", "left").join(collided, "digest", "left_anti")
    return _verdicts(agreed, "text_sha256" if sha else "digest").union(_verdicts(told_apart, "text_sha256"))


def _verdicts(rows: DataFrame, sha_column: str) -> DataFrame:
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col(sha_column).alias("text_sha256"))


def drop_copies(docs: DataFrame, verdicts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``verdicts`` ``(doc_id, kept)`` keeps no row of. Rows
    that share an id stay or go together, and rows without an id stay."""
    gone = saved(verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select(F.col("doc_id").alias(id_column)), "copies")
    return docs.join(gone, id_column, "left_anti").select(docs.columns)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another, over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
