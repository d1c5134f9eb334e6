"""Product analytics: best sellers, promotion use, margins, baskets and pricing.

These jobs price each line against the promotions printed on its own receipt
row.  That pairing happens inside the row with array functions (explode the
lines, then the promotions filtered to each line's product), so it needs no
join and no shuffle; only the final aggregates shuffle, after map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.keys import null_safe_join
from tillroll.functions.pricing import (LINE_AMOUNT, array_length, is_discounted,
                                        priced_columns, qualifying_quantity)
from tillroll.operators.normalize import dated_rows


def promotions_for(line_name: Column, promotions: Column) -> Column:
    """The promotions of a row whose product equals ``line_name`` exactly
    (a null name matches nothing)."""
    return F.filter(promotions, lambda p: p["Product"] == line_name)


def row_priced_lines(docs: DataFrame) -> DataFrame:
    """Every product line of dated rows, paired with each promotion of the same
    row for its product (or with none), and priced.

    Keeps Reference, business, sale date parts and the line's columns.
    """
    lines = dated_rows(docs).select(
        F.col("Reference").alias("receipt_ref"),
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
        "year", "month", "Promotions",
        F.explode("Products").alias("line"))
    pairs = lines.select(
        "receipt_ref", "business_abn", "business_name", "year", "month",
        F.col("line.Name").alias("product_name"),
        F.col("line.Cost").alias("product_cost"),
        F.col("line.Price").alias("product_price"),
        F.col("line.Quantity").alias("product_quantity"),
        F.explode_outer(promotions_for(F.col("line.Name"), F.col("Promotions")))
        .alias("promotion"))
    pairs = pairs.select(
        "*",
        F.col("promotion.Discount").alias("discount"),
        F.col("promotion.Per_Quantity").alias("per_quantity"),
        F.col("promotion").isNotNull().alias("has_promotion"))
    priced = priced_columns(F.col("product_cost"), F.col("product_price"),
                            F.col("product_quantity"), F.col("discount"), F.col("per_quantity"))
    return pairs.select("*", *[c.alias(n) for n, c in priced.items()]).drop("promotion")


def _top_per_group(totals: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest of their group (ties all kept).

    The maximum is an aggregate joined back on the group, so a group with very
    many members (a large business's products) is never buffered in one task.
    """
    best = totals.groupBy(*group).agg(F.max(measure).alias("best"))
    return (null_safe_join(totals, best, group)
            .where(F.col(measure) == F.col("best")).drop("best"))


def top_product_by_profit_per_year(docs: DataFrame) -> DataFrame:
    """Most profitable product of each business in each calendar year; ties all appear."""
    totals = (row_priced_lines(docs)
              .groupBy("business_name", "year", "product_name")
              .agg(F.sum("profit").cast(LINE_AMOUNT).alias("total_profit")))
    return _top_per_group(totals, ["business_name", "year"], "total_profit")


def top_product_by_quantity_per_year(docs: DataFrame) -> DataFrame:
    """Most popular product of each business in each calendar year by quantity sold."""
    totals = (row_priced_lines(docs)
              .groupBy("business_name", "year", "product_name")
              .agg(F.sum("product_quantity").cast("decimal(38,3)").alias("total_quantity")))
    return _top_per_group(totals, ["business_name", "year"], "total_quantity")


def promotion_usage(docs: DataFrame) -> DataFrame:
    """Per promotion's terms: lines it met, lines that qualified, and discount given."""
    pairs = row_priced_lines(docs).where("has_promotion")
    discounted = is_discounted(F.col("discount"), F.col("per_quantity"),
                               F.col("discount_qlf_qty"))
    return pairs.groupBy("business_name", "product_name", "discount", "per_quantity").agg(
        F.count(F.lit(1)).alias("matched_lines"),
        F.count_if(discounted).alias("qualifying_lines"),
        F.coalesce(F.sum(F.col("total_price") - F.col("price_after_discount")),
                   F.lit(0)).cast(LINE_AMOUNT).alias("discount_given"))


def below_cost_lines(docs: DataFrame) -> DataFrame:
    """Lines (or line and promotion pairs) sold at a loss after promotions."""
    return row_priced_lines(docs).where(F.col("profit") < 0).select(
        "receipt_ref", "business_name", "product_name", "product_quantity", "total_cost",
        "price_after_discount", "profit")


def _dated_lines(docs: DataFrame) -> DataFrame:
    return dated_rows(docs).select(
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
        "year", "month", F.inline("Products"))


def yearly_unit_margin_trend(docs: DataFrame) -> DataFrame:
    """Yearly average unit cost, price and margin per product, with the price change
    against the previous calendar year."""
    yearly = _dated_lines(docs).groupBy("business_name", F.col("Name").alias("product_name"),
                                        "year").agg(
        (F.sum("Cost").cast("double") / F.count("Cost")).alias("avg_unit_cost"),
        (F.sum("Price").cast("double") / F.count("Price")).alias("avg_unit_price"))
    by_year = Window.partitionBy("business_name", "product_name").orderBy("year")
    previous = F.max("avg_unit_price").over(by_year.rangeBetween(-1, -1))
    return (yearly
            .withColumn("avg_unit_margin", F.col("avg_unit_price") - F.col("avg_unit_cost"))
            .withColumn("prev_avg_unit_price", previous)
            .withColumn("price_change_pct",
                        F.when(F.col("prev_avg_unit_price") != 0,
                               (F.col("avg_unit_price") / F.col("prev_avg_unit_price") - 1)
                               * 100))
            .select("business_name", "product_name", "year", "avg_unit_cost", "avg_unit_price",
                    "avg_unit_margin", "prev_avg_unit_price", "price_change_pct"))


def product_price_history(docs: DataFrame) -> DataFrame:
    """Monthly range of unit prices and costs charged per product per business."""
    return _dated_lines(docs).groupBy(
        "business_abn", F.col("Name").alias("product_name"), "year", "month").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.min("Price").alias("min_price"), F.max("Price").alias("max_price"),
        F.min("Cost").alias("min_cost"), F.max("Cost").alias("max_cost"))


def basket_size_stats(docs: DataFrame) -> DataFrame:
    """Lines and items per receipt per business per month."""
    lines = array_length(F.col("Products"))
    zero = F.lit(0).cast("decimal(38,3)")
    items = F.coalesce(F.aggregate(
        "Products", zero,
        lambda acc, line: (acc + F.coalesce(line["Quantity"], F.lit(0))).cast("decimal(38,3)")),
        zero)
    rows = dated_rows(docs).select(
        F.col("Business.ABN").alias("business_abn"),
        F.col("Business.Name").alias("business_name"),
        "year", "month", lines.alias("lines"), items.alias("items"))
    return rows.groupBy("business_abn", "business_name", "year", "month").agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.avg(F.col("lines").cast("double")).alias("avg_lines"),
        (F.sum("items").cast("double") / F.count(F.lit(1))).alias("avg_items"),
        F.max("lines").cast("int").alias("max_lines"))


def _distinct_names(products: Column) -> Column:
    names = F.transform(products, lambda p: p["Name"])
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: n.isNotNull())))


def product_pair_counts(docs: DataFrame) -> DataFrame:
    """Receipts of each business that hold each pair of different products.

    The pairs of one receipt come from its own sorted set of product names
    (a and b with a before b), so the work per row is bounded by the row.
    """
    baskets = docs.select(F.col("Business.Name").alias("business_name"),
                          _distinct_names(F.col("Products")).alias("names"))
    firsts = baskets.where(F.size("names") >= 2).select(
        "business_name", "names", F.posexplode("names").alias("pos", "product_a"))
    pairs = firsts.select(
        "business_name", "product_a",
        F.explode(F.slice("names", F.col("pos") + 2, F.size("names") - F.col("pos") - 1))
        .alias("product_b"))
    return pairs.groupBy("business_name", "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("num_receipts"))


def promotion_fanout_lines(docs: DataFrame) -> DataFrame:
    """Products with two or more promotions on one receipt row (which double
    their lines in profit), with the number of promotions and lines."""
    per_name = docs.select(
        F.col("Reference").alias("receipt_ref"), "Products", "Promotions",
        F.explode(_distinct_names(F.col("Products"))).alias("product_name"))
    counted = per_name.select(
        "receipt_ref", "product_name",
        array_length(promotions_for(F.col("product_name"), F.col("Promotions")))
        .cast("bigint").alias("num_promotions"),
        F.size(F.filter("Products", lambda p: p["Name"] == F.col("product_name")))
        .cast("bigint").alias("num_lines"))
    return counted.where(F.col("num_promotions") >= 2)


def orphan_promotions(docs: DataFrame) -> DataFrame:
    """Promotions for a product the same receipt row does not contain."""
    exploded = docs.select(F.col("Reference").alias("receipt_ref"), "Products",
                           F.explode("Promotions").alias("promotion"))
    present = F.coalesce(
        F.exists("Products", lambda p: p["Name"] == F.col("promotion.Product")), F.lit(False))
    return exploded.where(~present).select(
        "receipt_ref",
        F.col("promotion.Product").alias("product_name"),
        F.col("promotion.Discount").alias("discount"),
        F.col("promotion.Per_Quantity").alias("per_quantity"))


def promotion_lift(docs: DataFrame) -> DataFrame:
    """Units per line sold under a qualifying promotion against units per line
    sold at full price, per business, product and calendar year.

    A line counts as promoted when any promotion of its own receipt row for its
    product qualifies (decided inside the row, so each line counts once
    however many promotions it has).  Lines without a quantity count as lines
    but add no units.  ``quantity_lift`` is promoted units per line over
    full-price units per line, null when either side has no line or no units.
    """
    lines = dated_rows(docs).select(
        F.col("Business.Name").alias("business_name"), "year", "Promotions",
        F.explode("Products").alias("line"))
    line = F.col("line")
    qualifies = F.exists(
        promotions_for(line["Name"], F.col("Promotions")),
        lambda p: is_discounted(p["Discount"], p["Per_Quantity"],
                                qualifying_quantity(line["Quantity"], p["Per_Quantity"])))
    flagged = lines.select("business_name", "year", line["Name"].alias("product_name"),
                           line["Quantity"].alias("quantity"),
                           F.coalesce(qualifies, F.lit(False)).alias("promoted"))
    promoted, regular = F.col("promoted"), ~F.col("promoted")
    zero = F.lit(0).cast("decimal(38,3)")
    totals = flagged.groupBy("business_name", "product_name", "year").agg(
        F.count_if(promoted).alias("promoted_lines"),
        F.coalesce(F.sum(F.when(promoted, F.col("quantity"))), zero)
        .cast("decimal(38,3)").alias("promoted_units"),
        F.count_if(regular).alias("regular_lines"),
        F.coalesce(F.sum(F.when(regular, F.col("quantity"))), zero)
        .cast("decimal(38,3)").alias("regular_units"))
    per_promoted = F.col("promoted_units").cast("double") / F.col("promoted_lines")
    per_regular = F.col("regular_units").cast("double") / F.col("regular_lines")
    return totals.withColumn(
        "quantity_lift",
        F.when((F.col("promoted_lines") > 0) & (F.col("regular_lines") > 0)
               & (F.col("regular_units") != 0), per_promoted / per_regular))
