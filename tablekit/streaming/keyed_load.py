"""A constrained load kept current from an arriving stream of raw rows.

Rows arrive as Parquet files in arrival order. Each micro-batch is appended under the rules of the batch load. The
first arrival of a key decides it for good, so a later row with a used key is refused however late it comes, and a row
refused when it arrived is never accepted later. Within a micro-batch the rows of a key are resolved as in the batch
load: the earliest wins, identical copies load once, differing rows that tie are all refused.

The decided keys are those of the stored table and its quarantine. Every batch looks only into those stored batches
whose range of keys it touches, so keys that rise with time keep the lookup small however long a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit.operators.checked import append_checked, create_checked
from tablekit.operators.joins import SharedKeySets
from tablekit.operators.rules import TableSpec
from tablekit.sources.tables import TableSpace


def run_keyed_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    spec: TableSpec,
    out_dir: str,
    checkpoint_dir: str,
    parents: dict[str, DataFrame] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file that has arrived under ``source_dir`` and return the accepted table.

    Table and quarantine are stored in a ``TableSpace`` under ``out_dir``. Files are taken oldest first, all new ones
    in one micro-batch or ``files_per_batch`` at a time; rows of equal arrival time must come in one micro-batch. A
    batch and its number are stored in one step, so a restart with the same ``checkpoint_dir`` neither loses nor
    repeats rows.
    """
    tables = TableSpace(spark, out_dir)
    if not tables.exists(spec.name):
        create_checked(tables, spec, source_schema)
    number, shared = f"tablekit.batch.{checkpoint_dir}", SharedKeySets()

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id > int(tables.properties(spec.name).get(number, -1)):
            append_checked(tables, spec, batch, parents, properties={number: str(batch_id)}, shared_keys=shared)

    reader = spark.readStream.schema(source_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    return tables.table(spec.name)
