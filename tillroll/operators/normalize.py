"""The seven normalised receipt tables, projected from nested documents.

Each is a narrow projection or generator over the document rows: no shuffle.
Nothing is deduplicated and text is kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_parts, sale_date


def receipts(docs: DataFrame) -> DataFrame:
    """Receipt headers with the sale date parsed (bad dates fail the job)."""
    return docs.select(
        F.col("Reference").alias("receipt_ref"),
        F.col("Sequence").alias("sequence_num"),
        sale_date(F.col("Date")).alias("receipt_date"),
        F.col("GST").alias("gst"),
        F.col("Terminal").alias("terminal_num"),
        F.col("Total").alias("receipt_total"),
    )


def receipt_businesses(docs: DataFrame) -> DataFrame:
    """Seller ABN and name per receipt; a missing business gives nulls."""
    return docs.select(
        F.col("Reference").alias("receipt_ref"),
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
    )


def receipt_cashiers(docs: DataFrame) -> DataFrame:
    """Cashier per receipt, null kept."""
    return docs.select(F.col("Reference").alias("receipt_ref"),
                       F.col("Cashier").alias("cashier_name"))


def receipt_customers(docs: DataFrame) -> DataFrame:
    """Customer per receipt; anonymous sales stay as rows with nulls."""
    return docs.select(
        F.col("Reference").alias("receipt_ref"),
        F.col("Customer.Name").alias("customer_name"),
        F.col("Customer.Points_Earnt").alias("customer_points"),
    )


def receipt_payments(docs: DataFrame) -> DataFrame:
    """One row per tender; a null or empty Payments array gives none."""
    return docs.select(F.col("Reference").alias("receipt_ref"), F.inline("Payments")).select(
        "receipt_ref",
        F.col("Method").alias("payment_method"),
        F.col("Amount").alias("payment_amount"),
    )


def receipt_products(docs: DataFrame) -> DataFrame:
    """One row per product line; repeated names on a receipt stay separate."""
    return docs.select(F.col("Reference").alias("receipt_ref"), F.inline("Products")).select(
        "receipt_ref",
        F.col("Name").alias("product_name"),
        F.col("Cost").alias("product_cost"),
        F.col("Price").alias("product_price"),
        F.col("Quantity").alias("product_quantity"),
    )


def receipt_promotions(docs: DataFrame) -> DataFrame:
    """One row per promotion printed on a receipt."""
    return docs.select(F.col("Reference").alias("receipt_ref"), F.inline("Promotions")).select(
        "receipt_ref",
        F.col("Product").alias("product_name"),
        F.col("Discount").alias("discount"),
        F.col("Per_Quantity").alias("per_quantity"),
    )


def dated_receipts(docs: DataFrame) -> DataFrame:
    """:func:`receipts` plus calendar year, month and English month name."""
    header = receipts(docs)
    return header.select("*", *[c.alias(n) for n, c in
                                calendar_parts(F.col("receipt_date")).items()])


def dated_rows(docs: DataFrame) -> DataFrame:
    """Document rows that carry a sale date, with the parsed ``sale_date`` and its
    calendar ``year`` and ``month`` (an unreadable date fails the job)."""
    parsed = sale_date(F.col("Date"))
    return (docs.where(F.col("Date").isNotNull())
            .withColumn("sale_date", parsed)
            .withColumn("year", F.year("sale_date"))
            .withColumn("month", F.month("sale_date")))
