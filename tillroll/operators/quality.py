"""Data-quality reports: contract null counts, reconciliations, gaps, repeats,
identity conflicts and late deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.pricing import (RECEIPT_AMOUNT, array_length, round_cents,
                                        row_line_amounts, sum_amounts)
from tillroll.functions.text import clean_payment_method
from tillroll.operators.normalize import dated_rows
from tillroll.schema import DOCUMENT_FIELDS

MONEY_SUM = "decimal(38,2)"


def _nulls_in(array: str, field: str) -> Column:
    return F.sum(array_length(F.filter(array, lambda e: e[field].isNull())))


def _lines_of_null_reference(array: str) -> Column:
    return F.sum(F.when(F.col("Reference").isNull(), array_length(F.col(array))).otherwise(0))


def check_contracts(docs: DataFrame) -> DataFrame:
    """Null count of every normalised column declared never null.

    All seven tables are counted in one pass over the documents: header
    columns directly, line-level columns by counting inside each array, so no
    table is materialised and nothing is exploded.
    """
    header = {
        ("receipts", "receipt_ref"): F.col("Reference"),
        ("receipts", "sequence_num"): F.col("Sequence"),
        ("receipts", "receipt_date"): dates.sale_date(F.col("Date")),
        ("receipts", "gst"): F.col("GST"),
        ("receipts", "terminal_num"): F.col("Terminal"),
        ("receipts", "receipt_total"): F.col("Total"),
        ("receipt_businesses", "receipt_ref"): F.col("Reference"),
        ("receipt_businesses", "business_abn"): F.col("Business.ABN"),
        ("receipt_businesses", "business_name"): F.col("Business.Name"),
        ("receipt_cashiers", "receipt_ref"): F.col("Reference"),
        ("receipt_cashiers", "cashier_name"): F.col("Cashier"),
        ("receipt_customers", "receipt_ref"): F.col("Reference"),
    }
    counts = {key: F.count_if(value.isNull()) for key, value in header.items()}
    arrays = {
        "receipt_payments": ("Payments", {"payment_method": "Method",
                                          "payment_amount": "Amount"}),
        "receipt_products": ("Products", {"product_name": "Name", "product_cost": "Cost",
                                          "product_price": "Price",
                                          "product_quantity": "Quantity"}),
        "receipt_promotions": ("Promotions", {"product_name": "Product",
                                              "discount": "Discount",
                                              "per_quantity": "Per_Quantity"}),
    }
    for table, (array, fields) in arrays.items():
        counts[(table, "receipt_ref")] = _lines_of_null_reference(array)
        for column, field in fields.items():
            counts[(table, column)] = _nulls_in(array, field)
    totals = docs.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"c{i}")
                        for i, c in enumerate(counts.values())])
    entries = [F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(f"c{i}").alias("null_count"))
               for i, (t, c) in enumerate(counts)]
    return totals.select(F.inline(F.array(*entries)))


def payment_reconciliation(docs: DataFrame) -> DataFrame:
    """Receipts whose payments do not add up to the amount charged."""
    zero = F.lit(0).cast(MONEY_SUM)
    paid = F.coalesce(F.aggregate(
        "Payments", zero,
        lambda acc, p: (acc + F.coalesce(p["Amount"], zero)).cast(MONEY_SUM)), zero)
    rows = docs.where(F.col("Total").isNotNull()).select(
        F.col("Reference").alias("receipt_ref"), "source_file", F.col("Total").alias("total"),
        paid.alias("paid"), array_length(F.col("Payments")).alias("num_payments"))
    return rows.where(F.col("paid") != F.col("total")).select(
        "receipt_ref", "source_file", "total", "paid",
        (F.col("paid") - F.col("total")).cast(MONEY_SUM).alias("difference"), "num_payments")


def gst_reconciliation(docs: DataFrame) -> DataFrame:
    """GST collected against a eleventh of the totals, per business per month."""
    rows = dated_rows(docs).where(F.col("Total").isNotNull()).withColumn(
        "expected", F.round(F.col("Total") / 11, 2).cast("decimal(14,2)"))
    off = F.col("GST").isNull() | (F.col("GST") != F.col("expected"))
    return rows.groupBy(F.col("Business.ABN").alias("business_abn"),
                        F.year("sale_date").alias("year"),
                        F.month("sale_date").alias("month")).agg(
        F.sum("Total").cast(MONEY_SUM).alias("total_sales"),
        F.coalesce(F.sum("GST"), F.lit(0)).cast(MONEY_SUM).alias("gst_collected"),
        F.sum("expected").cast(MONEY_SUM).alias("gst_expected"),
        F.count_if(off).alias("num_mismatched"))


def payment_method_mix(docs: DataFrame) -> DataFrame:
    """Count and amount of payments by cleaned tender name per business per month."""
    tenders = dated_rows(docs).select(
        F.col("Business.ABN").alias("business_abn"),
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        F.explode("Payments").alias("payment"))
    return tenders.groupBy(
        "business_abn", "year", "month",
        clean_payment_method(F.col("payment.Method")).alias("payment_method")).agg(
        F.count(F.lit(1)).alias("num_payments"),
        F.sum("payment.Amount").cast(MONEY_SUM).alias("amount"))


def sequence_gaps(docs: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Gaps between consecutive distinct receipt numbers of each ABN.

    Consecutive numbers are found per block of 2**bucket_bits numbers (a
    window over one block) and across blocks from the blocks' bounds, so no
    task ever sorts a whole business's receipts.
    """
    numbers = (docs.where(F.col("Business.ABN").isNotNull() & F.col("Sequence").isNotNull())
               .select(F.col("Business.ABN").alias("business_abn"),
                       F.col("Sequence").alias("seq"))
               .distinct()
               .withColumn("block", F.shiftright("seq", bucket_bits)))
    in_block = Window.partitionBy("business_abn", "block").orderBy("seq")
    within = numbers.select("business_abn", F.col("seq").alias("after_sequence"),
                            F.lead("seq").over(in_block).alias("before_sequence"))
    bounds = numbers.groupBy("business_abn", "block").agg(F.min("seq").alias("lo"),
                                                          F.max("seq").alias("hi"))
    by_block = Window.partitionBy("business_abn").orderBy("block")
    across = bounds.select("business_abn", F.col("hi").alias("after_sequence"),
                           F.lead("lo").over(by_block).alias("before_sequence"))
    pairs = within.unionByName(across).where(F.col("before_sequence").isNotNull())
    return (pairs.where(F.col("before_sequence") - F.col("after_sequence") > 1)
            .withColumn("missing_count",
                        F.col("before_sequence") - F.col("after_sequence") - 1))


def duplicate_reference_report(docs: DataFrame) -> DataFrame:
    """References delivered more than once: rows, differing versions, files and
    arrival span."""
    per_ref = docs.groupBy("Reference").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_distinct("source_file").alias("num_files"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived")).where(F.col("num_rows") >= 2)
    repeated = docs.join(per_ref.select("Reference"), "Reference", "left_semi")
    versions = (repeated.select("Reference", F.struct(*DOCUMENT_FIELDS).alias("content"))
                .groupBy("Reference", "content").agg(F.count(F.lit(1)).alias("copies"))
                .groupBy("Reference").agg(F.count(F.lit(1)).alias("num_versions")))
    return per_ref.join(versions, "Reference").select(
        F.col("Reference").alias("reference"), "num_rows", "num_versions", "num_files",
        "first_arrived", "last_arrived")


def business_identity_conflicts(docs: DataFrame) -> DataFrame:
    """ABN and name pairs where the ABN has several names or the name several ABNs."""
    pairs = (docs.where(F.col("Business.ABN").isNotNull() & F.col("Business.Name").isNotNull())
             .groupBy(F.col("Business.ABN").alias("business_abn"),
                      F.col("Business.Name").alias("business_name"))
             .agg(F.count(F.lit(1)).alias("num_receipts")))
    counted = (pairs
               .withColumn("abn_names", F.count(F.lit(1)).over(Window.partitionBy("business_abn")))
               .withColumn("name_abns",
                           F.count(F.lit(1)).over(Window.partitionBy("business_name"))))
    return counted.where((F.col("abn_names") > 1) | (F.col("name_abns") > 1))


_MICROS_PER_DAY = 86_400_000_000


def late_receipts_report(docs: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Late deliveries per business and sale month: whole days from midnight UTC
    of the sale date to arrival; late from ``late_after_days`` on."""
    rows = dated_rows(docs)
    elapsed = F.unix_micros("arrived_at") - F.unix_date("sale_date").cast("bigint") * _MICROS_PER_DAY
    whole_days = ((elapsed - F.pmod(elapsed, F.lit(_MICROS_PER_DAY)))
                  / F.lit(_MICROS_PER_DAY)).cast("int")
    rows = rows.withColumn("lateness_days", whole_days)
    late = F.col("lateness_days") >= late_after_days
    return rows.groupBy(F.col("Business.ABN").alias("business_abn"),
                        F.year("sale_date").alias("year"),
                        F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.count_if(late).alias("num_late"),
        F.coalesce(F.sum(F.when(late, F.col("Total"))), F.lit(0)).cast(MONEY_SUM)
        .alias("late_total"),
        F.max("lateness_days").cast("int").alias("max_lateness_days"))


def receipt_total_mismatch(docs: DataFrame) -> DataFrame:
    """Receipts whose charged total differs from their own priced lines."""
    computed = round_cents(sum_amounts(row_line_amounts(F.col("Products"), F.col("Promotions"),
                                                        "price_after_discount")))
    rows = docs.where(F.col("Total").isNotNull() & (array_length(F.col("Products")) > 0)).select(
        F.col("Reference").alias("receipt_ref"), "source_file", F.col("Total").alias("total"),
        computed.alias("computed_total"))
    return rows.where(F.col("computed_total") != F.col("total")).withColumn(
        "difference", (F.col("total") - F.col("computed_total")).cast(RECEIPT_AMOUNT))


def refund_summary(docs: DataFrame) -> DataFrame:
    """Refunds and zero-value sales per business per month (months with any)."""
    rows = dated_rows(docs).where(F.col("Total").isNotNull())
    refund = F.col("Total") < 0
    return (rows.groupBy(F.col("Business.ABN").alias("business_abn"),
                         F.col("Business.Name").alias("business_name"),
                         F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.count_if(refund).alias("num_refunds"),
                 F.coalesce(F.sum(F.when(refund, F.col("Total"))), F.lit(0)).cast(MONEY_SUM)
                 .alias("refund_amount"),
                 F.count_if(F.col("Total") == 0).alias("num_zero"),
                 F.count_if(F.col("Total") <= 0).alias("non_positive"))
            .where(F.col("non_positive") > 0).drop("non_positive"))
