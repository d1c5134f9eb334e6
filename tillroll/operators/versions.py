"""Repeated deliveries: drop exact copies, or keep the latest version of each receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import profit
from tillroll.schema import DELIVERED_FIELDS, DOCUMENT_FIELDS


def dedupe_receipt_docs(docs: DataFrame) -> DataFrame:
    """One row per distinct delivered row (all columns, nested values included).

    Copies collapse in the map-side partial aggregate before the shuffle, so a
    file loaded many times never crowds one task.
    """
    return docs.dropDuplicates()


def latest_versions(docs: DataFrame) -> DataFrame:
    """One row per Reference: the latest arrival, then the greatest file name.

    ``max_by`` keeps a single candidate per Reference in each partition before
    the shuffle, so a Reference delivered very many times stays cheap.
    """
    latest = docs.groupBy("Reference").agg(
        F.max_by(F.struct(*DELIVERED_FIELDS), F.struct("arrived_at", "source_file"))
        .alias("row"))
    return latest.select("row.*")


def merge_receipt_versions(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into a staging table keyed by Reference; newer arrivals
    replace older rows, and merging the same deliveries again changes nothing."""
    return latest_versions(current.select(*DELIVERED_FIELDS)
                           .unionByName(deliveries.select(*DELIVERED_FIELDS)))


def receipt_version_history(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Every version of each receipt with the time span in which it was valid.

    A delivery starts a new version when its document differs from the
    Reference's delivery before it (by arrival, then file name), so a return
    to earlier content is a new version and an unchanged re-delivery is none.
    ``valid_to`` is null for the latest version.  Exact copies collapse before
    the shuffle, so delivering a file again changes nothing.

    With ``repeated`` (:func:`~tillroll.operators.profit.repeated_references` of
    ``docs``) only those are put in order; a receipt delivered once is its own
    first and latest version.
    """
    if repeated is not None:
        shared = receipt_version_history(profit.shared_rows(
            docs, repeated, [name for name in DELIVERED_FIELDS if name != "Reference"]))
        return profit.single_receipts(docs, repeated).select(
            *DOCUMENT_FIELDS, F.lit(1).cast("bigint").alias("version_num"), F.col("arrived_at").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to")).unionByName(shared)
    order = Window.partitionBy("Reference").orderBy("arrived_at", "source_file")
    document = F.struct(*DOCUMENT_FIELDS)
    starts = (dedupe_receipt_docs(docs.select(*DELIVERED_FIELDS))
              .withColumn("unchanged", F.lag(document).over(order).eqNullSafe(document))
              .where(~F.col("unchanged")))
    return starts.select(
        *DOCUMENT_FIELDS,
        F.row_number().over(order).cast("bigint").alias("version_num"),
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"))
