"""Helpers shared by the streaming jobs.

Streams keep the rows of every micro-batch in a partition named after the batch. A batch that is
repeated after a failure replaces only its own rows, and no batch can overwrite another's, however
many files a month or a day arrives in. Tables made from these rows are brought up to date once per
run, after its last micro-batch, so that the work does not depend on how many files bring the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, in as many micro-batches as needed, then stop.

    The checkpoint records which files each batch took; a restart with the same checkpoint
    skips finished files and repeats only an unfinished batch.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def table_pattern(path: str) -> str:
    """`path` as a pattern that matches only itself: the streaming file source then takes a table
    stored as one file as well as one stored as a folder of files."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `df` (idempotent per partition)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


@dataclass
class BatchRows:
    """Rows of all micro-batches of a stream, one partition per batch (and `partition_by`)."""

    spark: SparkSession
    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                         self.path, "batch_id", *self.partition_by)

    def read(self) -> DataFrame:
        return (self.spark.read.schema(T.StructType([*self.schema.fields])
                                       .add("batch_id", T.LongType())).parquet(self.path))

    def update(self, rebuild: Callable[[DataFrame, int], None], checkpoint: str) -> None:
        """Call `rebuild` once with all rows written since it last succeeded.

        The checkpoint records which rows those are. A call that failed is repeated with the same rows.
        While no row was ever written, `rebuild` gets none and makes empty tables.
        """
        if self.read().isEmpty():
            rebuild(self.read(), 0)
            return
        written = self.spark.readStream.schema(self.read().schema).parquet(self.path)
        run_available(written.writeStream.foreachBatch(rebuild), checkpoint)
