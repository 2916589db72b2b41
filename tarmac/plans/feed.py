"""The landed topic as decoded, typed and checked records, shared by the record jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import records as R
from tarmac.sources.tables import read_spec, read_table
from tarmac.sources.topic import attach_batches, batched_messages, message_copies
from tarmac.spec import RecordSpec


class TopicFeed:
    """Lazy views over ``topic_messages`` + ``batch_offsets`` + ``field_rules``.

    * ``landed``    the topic as landed, copies included
    * ``messages``  one row per (topic, partition, offset), with ``copies`` and ``batch_id``
    * ``arrivals``  landed rows decoded, typed (wire texts kept as ``w_<column>``) and checked
                    (``rules_ok``, ``widths_ok``), copies included, with ``batch_id``
    * ``checked``   the same with one row per message and ``copies``

    Payloads are decoded before copies are removed, so that a job shuffles only the columns it
    uses. The last record per key is the same with copies, so such jobs read ``arrivals``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, spec: RecordSpec | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._spec = spec

    @cached_property
    def spec(self) -> RecordSpec:
        return self._spec or read_spec(self.spark, self.tables_dir)

    @property
    def landed(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "topic_messages")

    @property
    def batch_log(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "batch_offsets")

    @property
    def unique_messages(self) -> DataFrame:
        """Distinct messages with the number of landed copies, without batch ids."""
        return message_copies(self.landed)

    @property
    def messages(self) -> DataFrame:
        return batched_messages(self.landed, self.batch_log)

    def _arrivals(self, keep_bucket: bool) -> DataFrame:
        checked = R.check(R.decode(self.landed, self.spec), self.spec)
        return attach_batches(checked, self.batch_log, keep_bucket=keep_bucket)

    @property
    def arrivals(self) -> DataFrame:
        return self._arrivals(keep_bucket=False)

    @property
    def checked(self) -> DataFrame:
        arrivals = self._arrivals(keep_bucket=True)
        ids = ["topic", "partition", "_m_bucket", "offset"]   # as the batch lookup may have dealt the rows
        return (arrivals.groupBy(*ids)
                .agg(*[F.any_value(c).alias(c) for c in arrivals.columns if c not in ids], F.count(F.lit(1)).alias("copies"))
                .drop("_m_bucket"))

    @property
    def typed(self) -> DataFrame:
        return self.checked.drop("rules_ok", "widths_ok")

    @property
    def valid(self) -> DataFrame:
        """Records that pass the rules and fit their widths: the rows an upsert may write."""
        return self.checked.where(F.col("rules_ok") & F.col("widths_ok"))
