"""Schema of a receipt document and of the landing-file rows it is parsed from."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
QUANTITY = T.DecimalType(9, 3)
DISCOUNT = T.DecimalType(5, 4)

BUSINESS = T.StructType([
    T.StructField("ABN", T.StringType()),
    T.StructField("Name", T.StringType()),
])
CUSTOMER = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Points_Earnt", T.LongType()),
])
PRODUCT = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Cost", MONEY),
    T.StructField("Price", MONEY),
    T.StructField("Quantity", QUANTITY),
])
PROMOTION = T.StructType([
    T.StructField("Product", T.StringType()),
    T.StructField("Discount", DISCOUNT),
    T.StructField("Per_Quantity", T.IntegerType()),
])
PAYMENT = T.StructType([
    T.StructField("Method", T.StringType()),
    T.StructField("Amount", MONEY),
])

# The twelve fields of a receipt document, in document order.
DOCUMENT = T.StructType([
    T.StructField("Reference", T.StringType()),
    T.StructField("Sequence", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Business", BUSINESS),
    T.StructField("Cashier", T.StringType()),
    T.StructField("Terminal", T.LongType()),
    T.StructField("Customer", CUSTOMER),
    T.StructField("Products", T.ArrayType(PRODUCT)),
    T.StructField("Promotions", T.ArrayType(PROMOTION)),
    T.StructField("Payments", T.ArrayType(PAYMENT)),
    T.StructField("GST", MONEY),
    T.StructField("Total", MONEY),
])
DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]

# A delivered document as staged: the document plus the landing file it came
# from and when that file arrived.
DELIVERED = T.StructType(DOCUMENT.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
DELIVERED_FIELDS = [f.name for f in DELIVERED.fields]

# One landing file before parsing.
LANDING_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Nested fields that a CSV landing file carries as JSON text in a cell.
NESTED_FIELDS = ["Business", "Customer", "Products", "Promotions", "Payments"]

# Hand-supplied leaver counts per business and financial year.
LEAVER_COUNTS = T.StructType([
    T.StructField("business_name", T.StringType()),
    T.StructField("year_period", T.StringType()),
    T.StructField("num_employee_left", T.LongType()),
])
