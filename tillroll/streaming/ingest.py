"""Incremental ingestion of landing files into staging, restartable from a checkpoint."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import upkeep
from tillroll.sources import landing
from tillroll.sources.snapshots import TableSet
from tillroll.sources.tables import table_path

log = logging.getLogger("tillroll")


def ingest_new_receipts(spark: SparkSession, files: DataFrame, folder: str,
                        checkpoint: str, derived_folder: str | None = None) -> DataFrame:
    """Bring the staging table ``receipts`` of ``folder`` up to date from a stream
    of landing files, each file once.

    Each micro-batch of new files is parsed as by the batch loader; its rows
    are written to the batch's own partition of the staging table and its bad
    files to the ``quarantine`` table.  A batch that is replayed after a
    failure overwrites its own partition, so nothing is counted twice, and the
    checkpoint records which files were taken, so a restart misses none.
    Files edited or deleted after ingestion are not revisited.  With
    ``derived_folder`` the derived tables there (see :mod:`tillroll.plans.upkeep`)
    take in the new batches after the run, as one delivery.  Returns the staging table.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_landing_files(batch).persist()
        try:
            (landing.loaded_receipts(parsed).write.mode("overwrite")
             .parquet(f"{table_path(folder, 'receipts')}/batch_id={batch_id}"))
            (landing.quarantined_files(parsed).write.mode("overwrite")
             .parquet(f"{table_path(folder, 'quarantine')}/batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    query = (files.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    staged = spark.read.parquet(table_path(folder, "receipts"))
    if derived_folder is not None:
        _add_new_batches(spark, staged, derived_folder)
    log.info("staging holds %s rows after ingestion", staged.count())
    return staged.drop("batch_id")


def _add_new_batches(spark: SparkSession, staged: DataFrame, folder: str) -> None:
    """Bring derived tables up to date with the batches that they haven't taken in yet."""
    last = staged.agg(F.max("batch_id")).first()[0]
    taken = max(map(int, TableSet(spark, folder).deliveries), default=-1)
    if last is not None and last > taken:
        new = staged.where(F.col("batch_id") > taken).drop("batch_id")
        upkeep.apply_delivery(spark, new, folder, str(last))
