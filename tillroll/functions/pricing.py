"""Promotion-aware pricing of a product line, exact in decimal arithmetic.

A line carries unit cost, unit price and quantity; a promotion carries a
discount fraction and a quantity step.  Once the quantity reaches the step the
whole line is discounted, not only the qualifying units.  A step of 0 always
qualifies.  The functions take Columns, so they serve both flat rows and
lambda variables inside higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types of the line arithmetic: wide enough to stay exact.
LINE_AMOUNT = "decimal(38,9)"
QUALIFYING_QUANTITY = "decimal(38,3)"
RECEIPT_AMOUNT = "decimal(38,2)"


def _one() -> Column:
    """The decimal literal 1 with the narrowest type, so 1 - discount stays
    decimal(6,4) and price * (1 - discount) stays exact at decimal(31,9)."""
    return F.lit(1).cast("decimal(1,0)")


def total_cost(cost: Column, quantity: Column) -> Column:
    """Unit cost times quantity."""
    return cost * quantity


def total_price(price: Column, quantity: Column) -> Column:
    """Unit price times quantity, before any discount."""
    return price * quantity


def qualifying_quantity(quantity: Column, per_quantity: Column) -> Column:
    """Quantity rounded down to a multiple of the step; null without a step or for step 0."""
    return F.when(per_quantity != 0,
                  F.floor(F.try_divide(quantity, per_quantity)) * per_quantity)


def is_discounted(discount: Column, per_quantity: Column, qualifying: Column) -> Column:
    """Whether the promotion applies to the line (null counts as no)."""
    return F.coalesce(discount.isNotNull() & ((per_quantity == 0) | (qualifying > 0)),
                      F.lit(False))


def price_after_discount(price: Column, quantity: Column, discount: Column,
                         per_quantity: Column) -> Column:
    """Line price, discounted as a whole once the promotion applies."""
    gross = total_price(price, quantity)
    qualifying = qualifying_quantity(quantity, per_quantity)
    return F.when(is_discounted(discount, per_quantity, qualifying),
                  gross * (_one() - discount)).otherwise(gross)


def line_profit(cost: Column, price: Column, quantity: Column, discount: Column,
                per_quantity: Column) -> Column:
    """Discounted line price minus line cost (tax plays no part)."""
    return (price_after_discount(price, quantity, discount, per_quantity)
            - total_cost(cost, quantity))


def priced_columns(cost: Column, price: Column, quantity: Column, discount: Column,
                   per_quantity: Column) -> dict[str, Column]:
    """All priced columns of a line under one promotion (or none: nulls)."""
    qualifying = qualifying_quantity(quantity, per_quantity)
    after = price_after_discount(price, quantity, discount, per_quantity)
    return {
        "total_cost": total_cost(cost, quantity).cast(LINE_AMOUNT),
        "total_price": total_price(price, quantity).cast(LINE_AMOUNT),
        "discount_qlf_qty": qualifying.cast(QUALIFYING_QUANTITY),
        "price_after_discount": after.cast(LINE_AMOUNT),
        "profit": (after - total_cost(cost, quantity)).cast(LINE_AMOUNT),
    }


def round_cents(amount: Column) -> Column:
    """Round to cents, halves away from zero (Spark's decimal ``round``)."""
    return F.round(amount, 2).cast(RECEIPT_AMOUNT)


def array_length(values: Column) -> Column:
    """Number of elements, 0 for a null array."""
    return F.when(values.isNull(), F.lit(0)).otherwise(F.size(values))


def row_line_amounts(products: Column, promotions: Column, amount: str) -> Column:
    """Per receipt row: ``amount`` (``price_after_discount`` or ``profit``) of each
    line priced under each promotion of the same row for its product, or
    under none when there is no such promotion, as one array.

    Works inside the row with array functions, so no join or shuffle is needed.
    """
    def priced(line: Column, discount: Column, per_quantity: Column) -> Column:
        columns = priced_columns(line["Cost"], line["Price"], line["Quantity"], discount,
                                 per_quantity)
        return columns[amount]

    def for_line(line: Column) -> Column:
        matches = F.filter(promotions, lambda p: p["Product"] == line["Name"])
        unmatched = F.array(priced(line, F.lit(None).cast("decimal(5,4)"),
                                   F.lit(None).cast("int")))
        matched = F.transform(matches, lambda p: priced(line, p["Discount"], p["Per_Quantity"]))
        return F.when(array_length(matches) == 0, unmatched).otherwise(matched)

    return F.flatten(F.transform(products, for_line))


def row_best_profits(products: Column, promotions: Column) -> Column:
    """Per receipt row: the profit of each line, priced once under the largest
    discount that a promotion of the same row gives it, as one array."""
    def for_line(line: Column) -> Column:
        given = F.filter(promotions, lambda p: (p["Product"] == line["Name"]) & is_discounted(
            p["Discount"], p["Per_Quantity"],
            qualifying_quantity(line["Quantity"], p["Per_Quantity"])))
        best = F.array_max(F.transform(given, lambda p: p["Discount"]))
        columns = priced_columns(line["Cost"], line["Price"], line["Quantity"], best, F.lit(0))
        return columns["profit"]

    return F.transform(products, for_line)


def sum_amounts(amounts: Column) -> Column:
    """Sum of the non-null elements; null when none is non-null."""
    # One digit less than a line amount: adding two of these keeps all nine places.
    kind = "decimal(37,9)"

    def add(total: Column, amount: Column) -> Column:
        amount = amount.cast(kind)
        return F.coalesce((total + amount).cast(kind), total, amount)

    return F.aggregate(amounts, F.lit(None).cast(kind), add)


def row_total(products: Column, promotions: Column, amount: str) -> Column:
    """Per receipt row: sum of :func:`row_line_amounts`, rounded to cents."""
    return round_cents(sum_amounts(row_line_amounts(products, promotions, amount)))


def row_totals(products: Column, promotions: Column) -> Column:
    """Per receipt row: a struct of the sums of ``total_cost``, ``total_price``,
    ``price_after_discount`` and ``profit`` over all lines, each under every promotion
    of the same row for its product, rounded to cents; null where no line has the amount.

    Every line is priced once, in one pass.
    """
    names = ["total_cost", "total_price", "price_after_discount", "profit"]
    kind = "decimal(37,9)"

    def add(total: Column, line: Column, discount: Column, per_quantity: Column) -> Column:
        priced = priced_columns(line["Cost"], line["Price"], line["Quantity"], discount, per_quantity)
        return F.struct(*[F.coalesce((total[name] + priced[name].cast(kind)).cast(kind), total[name],
                                     priced[name].cast(kind)).alias(name) for name in names])

    def add_line(total: Column, line: Column) -> Column:
        none = F.struct(F.lit(None).cast("string").alias("Product"),
                        F.lit(None).cast("decimal(5,4)").alias("Discount"),
                        F.lit(None).cast("int").alias("Per_Quantity"))
        matches = F.filter(promotions, lambda p: p["Product"] == line["Name"])
        return F.aggregate(F.when(array_length(matches) > 0, matches).otherwise(F.array(none)), total,
                           lambda so_far, p: add(so_far, line, p["Discount"], p["Per_Quantity"]))

    start = F.struct(*[F.lit(None).cast(kind).alias(name) for name in names])
    return F.aggregate(products, start, add_line,
                       lambda total: F.struct(*[round_cents(total[name]).alias(name) for name in names]))
