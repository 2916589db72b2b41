"""Load files into the lookup table as they land in a folder.

The stream of files has the columns of Spark's binary file source; the contents of files from a
folder are only read within the micro-batch. Each micro-batch of new files leaves its changes, its rejected records and the files it could not read, all in folders of its
own that a replay replaces. The checkpoint remembers the files, so a restart loads only new ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import records as R
from tarmac.plans.files import FILE_ORDER, typed_file_records
from tarmac.session import run_folder
from tarmac.sources.landing import LandedFiles, large_file_pieces, read_landing
from tarmac.sources.tables import read_spec, read_table, table_path
from tarmac.sources.topic import stream_path
from tarmac.streaming.ingest import IngestJob

FILES = "path string, modificationTime timestamp, length bigint, content binary"
REJECTS = ("path string, member string, row_no int, errors array<struct<field: string, rule: string>>, "
           "epoch bigint")


class FolderIngest(IngestJob):
    """Upsert the records of landed files, the last valid one per key in order of arrival, then path,
    member and record number. Files may arrive in any number of micro-batches.

    Files above ``most_bytes`` do not fit a row; they are read by ranges as plain CSV, or reported
    as unreadable if they are archives."""

    order = ["modificationTime", *FILE_ORDER]
    most_bytes = 1 << 30

    def landed(self, batch: DataFrame) -> LandedFiles:
        if "content" in batch.columns:
            return LandedFiles(batch)
        # One micro-batch names a bounded number of files.
        files = [(f.path, f.length) for f in batch.select("path", "length").collect()]
        large = [path for path, length in files if length > self.most_bytes]
        small = [path for path, length in files if length <= self.most_bytes]
        contents = read_landing(self.spark, small) if small else self.spark.createDataFrame([], FILES)
        pieces = [large_file_pieces(self.spark, path) for path in large]
        return LandedFiles(contents, more=reduce(DataFrame.unionByName, pieces) if pieces else None)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.select("path", "modificationTime")
        landed = self.landed(batch)
        records = landed.records().join(arrived, "path")
        checked = R.check(typed_file_records(records, self.spec, "modificationTime"), self.spec).persist()
        try:
            self.write_table(checked, epoch_id)
            (R.reject_rows(checked, self.spec).select(*FILE_ORDER, "errors")
             .write.mode("overwrite").parquet(f"{self.quarantine_path}/epoch={epoch_id}"))
        finally:
            checked.unpersist()
        (landed.unreadable()
         .write.mode("overwrite").parquet(f"{self.root}/unreadable/epoch={epoch_id}"))

    def quarantine(self) -> DataFrame:
        """Rejected records with the file, member and record number they came from."""
        return self.spark.read.schema(REJECTS).parquet(self.quarantine_path).drop("epoch")

    def unreadable(self) -> DataFrame:
        """Paths of damaged archives, none of whose records were loaded."""
        return self.spark.read.schema("path string, epoch bigint").parquet(f"{self.root}/unreadable").select("path")


def folder_stream(spark: SparkSession, path_glob: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The files of a landing folder, each once, as they arrive: where they are, not what they hold."""
    return (spark.readStream.format("binaryFile").option("maxFilesPerTrigger", str(max_files_per_trigger))
            .schema(FILES).load(path_glob).drop("content"))


def ingest_landing_folder(spark: SparkSession, tables_dir: str, root: str | None = None,
                          landing: str | None = None) -> DataFrame:
    """The lookup table after loading every file that has landed and was not loaded yet.

    Files come from the folder or glob ``landing``, or from the table ``landing_files`` when none is
    given. With the same ``root`` the next run goes on where this one ended."""
    job = FolderIngest(spark, read_spec(spark, tables_dir), root or run_folder(spark, "landing"),
                       read_table(spark, tables_dir, "airport_lookup"))
    files = folder_stream(spark, landing) if landing else (
        spark.readStream.schema(FILES).parquet(stream_path(table_path(tables_dir, "landing_files"))))
    job.run(files)
    return job.table()
