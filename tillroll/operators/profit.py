"""Sales facts and promotion-aware profit by line, receipt and month.

The receipt reference joins the normalised tables.  References are meant to be
unique, but a delivery can repeat one (a file loaded twice, re-sent or
corrected), and the tables are joined on it as delivered: a Reference on k
rows pairs every header with every business row, every line with every
promotion of that Reference.  Row-level facts reproduce that fan-out exactly.

Aggregates never build the pairs.  Identical values on one Reference are
first collapsed into a count of copies (a map-side partial aggregate, so a
hot group of copies never lands whole in one task) and the pairs are weighted
by the product of the copy counts, which gives the same sums and counts.

Few References repeat.  Given their list (:func:`repeated_references`), every
function here takes all other receipts from their own rows and joins only these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.functions.pricing import (RECEIPT_AMOUNT, array_length, priced_columns, round_cents,
                                        row_best_profits, row_total, row_totals, sum_amounts)
from tillroll.operators.normalize import (dated_receipts, receipt_businesses, receipt_products,
                                          receipt_promotions)
from tillroll.session import checkpoint_root

MONTH_KEYS = ["business_abn", "business_name", "year", "month", "month_name"]
BUSINESS_KEYS = ["business_abn", "business_name"]
HEADER_FIELDS = ["Sequence", "Date", "Terminal", "GST", "Total"]

# Copy counts are multiplied into sums as decimal(12,0); values are first held
# at decimal(25,9), so each product is exact at decimal(38,9).  Amounts in cents
# keep their places with any count.
_COPIES = "decimal(12,0)"
_WEIGHTED_LINE_AMOUNT = "decimal(25,9)"
_PAIRS = "decimal(20,0)"

BROADCAST_BYTES = 256 << 20  # largest list of repeated References sent to every executor


def business_sales(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Receipt headers with their business and calendar year, month and month name."""
    if repeated is not None:
        return single_receipts(docs, repeated).select(*_sale_columns()).unionByName(
            business_sales(shared_rows(docs, repeated, [*HEADER_FIELDS, "Business"])))
    header = dated_receipts(docs).select("receipt_ref", "receipt_date", "receipt_total", "gst",
                                         "year", "month", "month_name")
    return header.join(receipt_businesses(docs), "receipt_ref").select(
        "business_abn", "business_name", "receipt_ref", "receipt_date", "receipt_total", "gst",
        "year", "month", "month_name")


def _sale_columns() -> list[F.Column]:
    """The columns of :func:`business_sales` for a receipt delivered once."""
    date = dates.sale_date(F.col("Date"))
    return [F.col("Business.ABN").alias("business_abn"), F.col("Business.Name").alias("business_name"),
            F.col("Reference").alias("receipt_ref"), date.alias("receipt_date"),
            F.col("Total").alias("receipt_total"), F.col("GST").alias("gst"),
            *[part.alias(name) for name, part in dates.calendar_parts(date).items()]]


def _lines_with_promotions(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    if repeated is not None:
        line, offer = F.col("line"), F.col("offer")
        single = (single_receipts(docs, repeated)
                  .select("Reference", "Promotions", F.explode("Products").alias("line"))
                  .select("Reference", "line", F.explode_outer(F.filter(
                      "Promotions", lambda p: p["Product"] == line["Name"])).alias("offer"))
                  .select(F.col("Reference").alias("receipt_ref"), line["Name"].alias("product_name"),
                          line["Cost"].alias("product_cost"), line["Price"].alias("product_price"),
                          line["Quantity"].alias("product_quantity"), offer["Discount"].alias("discount"),
                          offer["Per_Quantity"].alias("per_quantity")))
        return single.unionByName(
            _lines_with_promotions(shared_rows(docs, repeated, ["Products", "Promotions"])))
    return receipt_products(docs).join(receipt_promotions(docs),
                                       ["receipt_ref", "product_name"], "left")


def line_profits(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Every product line priced under each promotion for it on its Reference."""
    pairs = _lines_with_promotions(docs, repeated)
    priced = priced_columns(F.col("product_cost"), F.col("product_price"),
                            F.col("product_quantity"), F.col("discount"), F.col("per_quantity"))
    return pairs.select(
        "receipt_ref", "product_name", "product_cost", "product_price", "product_quantity",
        priced["total_cost"].alias("total_cost"), priced["total_price"].alias("total_price"),
        "discount", "per_quantity",
        priced["discount_qlf_qty"].alias("discount_qlf_qty"),
        priced["price_after_discount"].alias("price_after_discount"),
        priced["profit"].alias("profit"))


def product_promotion_terms(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Product lines with the terms of each promotion for them, 0 when none applies."""
    return _lines_with_promotions(docs, repeated).select(
        "receipt_ref", "product_name", "product_cost", "product_price", "product_quantity",
        F.coalesce("discount", F.lit(0).cast("decimal(5,4)")).alias("discount"),
        F.coalesce("per_quantity", F.lit(0)).alias("per_quantity"))


def repeated_references(docs: DataFrame) -> DataFrame | None:
    """References found on several rows of ``docs``, counted at once and saved in
    the checkpoint folder; None if they are too many to broadcast."""
    checkpoint_root(docs.sparkSession)
    repeated = (docs.where(F.col("Reference").isNotNull())
                .groupBy("Reference").count()
                .where("count > 1").select("Reference").checkpoint())
    return repeated if repeated.count() * 64 <= BROADCAST_BYTES else None


def _is_joined(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with ``joined``: whether a row shares its Reference or has none.

    Only hashes are broadcast.  A receipt delivered once whose Reference has the
    hash of a shared one is joined too, which gives the same rows.
    """
    marks = (repeated.select(F.xxhash64("Reference").alias("reference_hash")).distinct()
             .withColumn("repeated", F.lit(True)))
    return (docs.withColumn("reference_hash", F.xxhash64("Reference"))
            .join(F.broadcast(marks), "reference_hash", "left")
            .withColumn("joined", F.col("repeated").isNotNull() | F.col("Reference").isNull())
            .drop("reference_hash", "repeated"))


def single_receipts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows whose Reference occurs once."""
    return _is_joined(docs, repeated).where(~F.col("joined"))


def _single_sales(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows with product lines whose Reference occurs once."""
    return single_receipts(docs, repeated).where(array_length(F.col("Products")) > 0)


def shared_rows(docs: DataFrame, repeated: DataFrame, fields: list[str]) -> DataFrame:
    """``fields`` of the rows that share their Reference or have none, saved at once:
    they are few and each side of a join reads them."""
    checkpoint_root(docs.sparkSession)
    return _is_joined(docs, repeated).where("joined").select("Reference", *fields).checkpoint()


def _receipt_totals() -> list[F.Column]:
    """The amounts of :func:`sale_profits` from ``totals`` (:func:`row_totals`)."""
    return [F.col("totals.total_cost").alias("total_cost"), F.col("totals.total_price").alias("total_price"),
            F.col("totals.price_after_discount").alias("total_price_after_discount"),
            F.col("totals.profit").alias("total_profit")]


def sale_profits(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Cost, price, discounted price and profit per receipt, rounded to cents after summing."""
    if repeated is not None:
        single = _single_sales(docs, repeated).select(
            F.col("Reference").alias("receipt_ref"),
            row_totals(F.col("Products"), F.col("Promotions")).alias("totals"))
        return single.select("receipt_ref", *_receipt_totals()).unionByName(
            sale_profits(shared_rows(docs, repeated, ["Products", "Promotions"])))
    lines = (receipt_products(docs)
             .groupBy("receipt_ref", "product_name", "product_cost", "product_price",
                      "product_quantity")
             .agg(F.count(F.lit(1)).alias("line_copies")))
    promotions = (receipt_promotions(docs)
                  .groupBy("receipt_ref", "product_name", "discount", "per_quantity")
                  .agg(F.count(F.lit(1)).alias("promotion_copies")))
    pairs = lines.join(promotions, ["receipt_ref", "product_name"], "left")
    copies = (F.col("line_copies") * F.coalesce("promotion_copies", F.lit(1))).cast(_COPIES)
    priced = priced_columns(F.col("product_cost"), F.col("product_price"),
                            F.col("product_quantity"), F.col("discount"), F.col("per_quantity"))

    def weighted_sum(name: str) -> F.Column:
        return round_cents(F.sum(priced[name].cast(_WEIGHTED_LINE_AMOUNT) * copies))

    return pairs.groupBy("receipt_ref").agg(
        weighted_sum("total_cost").alias("total_cost"),
        weighted_sum("total_price").alias("total_price"),
        weighted_sum("price_after_discount").alias("total_price_after_discount"),
        weighted_sum("profit").alias("total_profit"))


def business_sales_profits(docs: DataFrame, sales: DataFrame | None = None,
                           profits: DataFrame | None = None,
                           repeated: DataFrame | None = None) -> DataFrame:
    """Receipt-level profit fact; receipts without product lines drop out.

    ``sales`` and ``profits`` may be given as already saved
    :func:`business_sales` and :func:`sale_profits` tables of ``docs``.
    """
    if repeated is not None:
        single = _single_sales(docs, repeated).select(
            *_sale_columns(), row_totals(F.col("Products"), F.col("Promotions")).alias("totals"))
        joined = business_sales_profits(shared_rows(
            docs, repeated, [*HEADER_FIELDS, "Business", "Products", "Promotions"]))
        return single.select(*single.columns[:-1], *_receipt_totals()).select(*joined.columns).unionByName(joined)
    sales = business_sales(docs) if sales is None else sales
    profits = sale_profits(docs) if profits is None else profits
    return sales.join(profits, "receipt_ref").select(
        "business_abn", "business_name", "receipt_date", "year", "month", "month_name",
        "receipt_ref", "receipt_total", "gst", "total_cost", "total_price",
        "total_price_after_discount", "total_profit")


def _weighted_month_pairs(docs: DataFrame, profits: DataFrame | None = None) -> DataFrame:
    """(Reference, business, month) with the number of header-business pairs
    behind it and the Reference's rounded profit: the factorised form of
    the receipt-level profit fact.

    One scan counts the copies of each (Reference, month, business) value;
    after one shuffle by Reference the month and business marginals, their
    pairing and the join with the receipt profits all reuse that partitioning.
    """
    joint = docs.select(F.col("Reference").alias("receipt_ref"), *_month_columns())
    copies = (joint.groupBy(*joint.columns).agg(F.count(F.lit(1)).alias("copies"))
              .repartition("receipt_ref"))
    headers = copies.groupBy("receipt_ref", "year", "month", "month_name").agg(
        F.sum("copies").alias("header_copies"))
    businesses = copies.groupBy("receipt_ref", "business_abn", "business_name").agg(
        F.sum("copies").alias("business_copies"))
    profits = (sale_profits(docs) if profits is None else profits).select(
        "receipt_ref", "total_profit")
    return (headers.join(businesses, "receipt_ref").join(profits, "receipt_ref")
            .withColumn("pairs", F.col("header_copies") * F.col("business_copies")))


def business_monthly_profits(docs: DataFrame, profits: DataFrame | None = None,
                             repeated: DataFrame | None = None) -> DataFrame:
    """Total profit (of receipts already rounded to cents) and number of sales
    for each business in each calendar month with sales.

    ``profits`` may be given as the already saved :func:`sale_profits` of
    ``docs``, or ``repeated`` as its :func:`repeated_references`, so that only
    those are joined.
    """
    if repeated is None:
        return monthly_profits_from_pairs(_weighted_month_pairs(docs, profits))
    single = _single_sales(docs, repeated).select(
        *_month_columns(), F.lit(1).cast("bigint").alias("pairs"),
        row_total(F.col("Products"), F.col("Promotions"), "profit").alias("total_profit"))
    joined = _weighted_month_pairs(shared_rows(
        docs, repeated, ["Date", "Business", "Products", "Promotions"]))
    return monthly_profits_from_pairs(single.unionByName(joined.select(*single.columns)))


def _month_columns() -> list[F.Column]:
    """Business and calendar month of a delivered document."""
    parts = dates.calendar_parts(dates.sale_date(F.col("Date")))
    return [F.col("Business.ABN").alias("business_abn"), F.col("Business.Name").alias("business_name"),
            *[part.alias(name) for name, part in parts.items()]]


def monthly_profits_from_pairs(pairs: DataFrame) -> DataFrame:
    """Monthly sums of receipt profit weighted by the header-business pairs behind them."""
    return pairs.groupBy(*MONTH_KEYS).agg(
        F.sum(F.col("total_profit") * F.col("pairs").cast(_PAIRS))
        .cast(RECEIPT_AMOUNT).alias("total_monthly_profit"),
        F.sum("pairs").cast("bigint").alias("num_of_sales"))


def touched_month_keys(docs: DataFrame, late: F.Column,
                       repeated: DataFrame | None = None) -> DataFrame:
    """Months of the monthly profit table fed by References with a ``late`` row.

    With ``repeated`` (:func:`repeated_references` of ``docs``), a receipt
    delivered once is judged by its own row.
    """
    shared = docs if repeated is None else _is_joined(docs, repeated).where("joined")
    refs = shared.where(late).select(F.col("Reference").alias("receipt_ref")).distinct()
    keys = _weighted_month_pairs(shared).join(refs, "receipt_ref", "left_semi").select(*MONTH_KEYS)
    if repeated is not None:
        keys = keys.unionByName(_single_sales(docs, repeated).where(late).select(*_month_columns()))
    return keys.distinct()


def rows_feeding(docs: DataFrame, months: list[int | None],
                 repeated: DataFrame | None = None) -> DataFrame:
    """Rows of ``docs`` that the profit of ``months`` (see :func:`~tillroll.functions.dates.month_index`)
    depends on: those dated in one of them, and all that share a Reference."""
    if repeated is None:
        return docs
    date = dates.sale_date(F.col("Date"))
    within = in_months(F.year(date), F.month(date), months)
    return _is_joined(docs, repeated).where(F.col("joined") | within).drop("joined")


def in_months(year: F.Column, month: F.Column, months: list[int | None]) -> F.Column:
    """Whether a month is one of ``months``; None stands for an unknown month."""
    dated = [m for m in months if m is not None]
    index = dates.month_index(year, month)
    return F.coalesce(index.isin(dated), F.lit(None in months))


def sales_details(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Line-level sales fact with business, sale date and a month-year label."""
    if repeated is not None:
        joined = sales_details(shared_rows(docs, repeated, [*HEADER_FIELDS, "Business", "Products"]))
        line = F.col("line")
        return (single_receipts(docs, repeated)
                .select(*_sale_columns(), F.explode("Products").alias("line"))
                .select("*", dates.month_year_label(F.col("month"), F.col("year")).alias("month_year"),
                        line["Name"].alias("product_name"), line["Cost"].alias("product_cost"),
                        line["Price"].alias("product_price"), line["Quantity"].alias("product_quantity"))
                .select(*joined.columns).unionByName(joined))
    header = dated_receipts(docs).select("receipt_ref", "receipt_date", "year", "month")
    business = receipt_businesses(docs).select("receipt_ref", "business_name")
    return (header.join(business, "receipt_ref").join(receipt_products(docs), "receipt_ref")
            .select("receipt_ref", "business_name", "receipt_date", "month", "year",
                    dates.month_year_label(F.col("month"), F.col("year")).alias("month_year"),
                    "product_name", "product_cost", "product_price", "product_quantity"))


def monthly_profit_series(monthly: DataFrame, business: str | None = None) -> DataFrame:
    """Monthly profits labelled ``<month>-<year>`` in chronological order per business."""
    series = monthly.withColumn("month_year",
                                dates.month_year_label(F.col("month"), F.col("year")))
    if business is not None:
        series = series.where(F.col("business_name") == F.lit(business))
    return series.orderBy(F.col("business_name").asc_nulls_last(),
                          F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def distinct_businesses(monthly: DataFrame) -> DataFrame:
    """Business names that have a monthly profit series."""
    return monthly.select("business_name").distinct()


def _dated_months(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def most_profitable_months(monthly: DataFrame) -> DataFrame:
    """Each business's month or months with the highest profit; ties all appear."""
    best = F.max("total_monthly_profit").over(Window.partitionBy(*BUSINESS_KEYS))
    return (_dated_months(monthly).where(F.col("total_monthly_profit").isNotNull())
            .withColumn("best", best)
            .where(F.col("total_monthly_profit") == F.col("best"))
            .select("business_abn", "business_name", "year", "month", "month_name",
                    "total_monthly_profit"))


def yearly_business_profit(monthly: DataFrame) -> DataFrame:
    """Profit and number of sales per business per calendar year."""
    return monthly.groupBy("business_abn", "business_name", "year").agg(
        F.sum("total_monthly_profit").cast(RECEIPT_AMOUNT).alias("total_yearly_profit"),
        F.sum("num_of_sales").cast("bigint").alias("num_of_sales"))


def seasonal_profit_index(monthly: DataFrame) -> DataFrame:
    """Average profit of each calendar month relative to the business's average month."""
    rows = _dated_months(monthly).where(F.col("total_monthly_profit").isNotNull())
    per_month = rows.groupBy(*BUSINESS_KEYS, "month").agg(
        F.sum("total_monthly_profit").alias("month_sum"),
        F.count(F.lit(1)).alias("month_count"))
    business = Window.partitionBy(*BUSINESS_KEYS)
    business_mean = (F.sum("month_sum").over(business).cast("double")
                     / F.sum("month_count").over(business))
    avg_month = F.col("month_sum").cast("double") / F.col("month_count")
    return per_month.select(
        *BUSINESS_KEYS, "month",
        avg_month.alias("avg_month_profit"),
        F.when(business_mean != 0, avg_month / business_mean).alias("seasonal_index"))


def _by_month_index(monthly: DataFrame) -> tuple[DataFrame, Window]:
    rows = _dated_months(monthly).withColumn(
        "month_idx", dates.month_index(F.col("year"), F.col("month")))
    return rows, Window.partitionBy(*BUSINESS_KEYS).orderBy("month_idx")


def trailing_three_month_profit(monthly: DataFrame) -> DataFrame:
    """Profit over each calendar month and the two before it (absent months add nothing)."""
    rows, window = _by_month_index(monthly)
    return rows.select(
        *BUSINESS_KEYS, "year", "month", "total_monthly_profit",
        F.sum("total_monthly_profit").over(window.rangeBetween(-2, 0))
        .cast(RECEIPT_AMOUNT).alias("trailing_3m_profit"))


def month_over_month_profit_change(monthly: DataFrame) -> DataFrame:
    """Profit change against the immediately preceding calendar month, if it has sales."""
    rows, window = _by_month_index(monthly)
    previous = F.max("total_monthly_profit").over(window.rangeBetween(-1, -1))
    return (rows.withColumn("prev_month_profit", previous.cast(RECEIPT_AMOUNT))
            .select(*BUSINESS_KEYS, "year", "month", "total_monthly_profit",
                    "prev_month_profit",
                    (F.col("total_monthly_profit") - F.col("prev_month_profit"))
                    .cast(RECEIPT_AMOUNT).alias("profit_change")))


def corrected_monthly_profits(latest: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly profit per ABN with every receipt and line counted once, beside
    the profit reported in ``monthly`` (:func:`business_monthly_profits`).

    ``latest`` holds one row per Reference.  Its lines are priced inside the
    row, each under its best promotion only.  A month found on one side only
    has 0 on the other.
    """
    keys = ["business_abn", "year", "month"]
    none = F.lit(0).cast(RECEIPT_AMOUNT)
    parts = dates.calendar_parts(dates.sale_date(F.col("Date")))
    corrected = (latest.where(F.col("Date").isNotNull() & (array_length(F.col("Products")) > 0))
                 .select(F.col("Business.ABN").alias("business_abn"),
                         parts["year"].alias("year"), parts["month"].alias("month"),
                         F.lit(1).alias("sales"),
                         round_cents(sum_amounts(row_best_profits(
                             F.col("Products"), F.col("Promotions")))).alias("corrected"),
                         none.alias("reported")))
    reported = _dated_months(monthly).select(
        *keys, F.lit(0).alias("sales"), none.alias("corrected"),
        F.col("total_monthly_profit").alias("reported"))

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name).cast(RECEIPT_AMOUNT), none)

    return (corrected.unionByName(reported).groupBy(*keys)
            .agg(F.sum("sales").cast("bigint").alias("num_of_sales"),
                 total("corrected").alias("corrected_profit"),
                 total("reported").alias("reported_profit"))
            .withColumn("overstatement", (F.col("reported_profit") - F.col("corrected_profit"))
                        .cast(RECEIPT_AMOUNT)))


def profit_change_drivers(docs: DataFrame) -> DataFrame:
    """Each business's profit change against the financial year before, split into
    selling prices, unit costs, volume and changed product range.

    Lines count before promotions.  A product sold in both years is compared
    at this year's quantity; one sold in only one of them (or with a quantity
    of 0 or less) changes the range.
    """
    sale_date = dates.sale_date(F.col("Date"))
    product = ["business_name", "product_name"]
    lines = (docs.where(F.col("Date").isNotNull())
             .select(F.col("Business.Name").alias("business_name"),
                     dates.fiscal_year(F.year(sale_date), F.month(sale_date)).alias("fiscal_year"),
                     F.explode("Products").alias("line"))
             .where(F.col("line.Cost").isNotNull() & F.col("line.Price").isNotNull()
                    & F.col("line.Quantity").isNotNull()))
    yearly = (lines.groupBy("business_name", F.col("line.Name").alias("product_name"), "fiscal_year")
              .agg(F.sum("line.Quantity").alias("q"),
                   F.sum(F.col("line.Price") * F.col("line.Quantity")).alias("r"),
                   F.sum(F.col("line.Cost") * F.col("line.Quantity")).alias("c")))
    # Every year's sums serve twice: as that year, and as the year before the next.
    sums = F.struct("q", "r", "c")
    absent = F.lit(None).cast(yearly.select(sums).schema[0].dataType)
    paired = (yearly.select(*product, F.explode(F.array(
        F.struct(F.col("fiscal_year").alias("year"), sums.alias("now"), absent.alias("before")),
        F.struct((F.col("fiscal_year") + 1).alias("year"), absent.alias("now"),
                 sums.alias("before")))).alias("side"))
        .groupBy(*product, F.col("side.year").alias("fiscal_year"))
        .agg(F.first("side.now", ignorenulls=True).alias("now"),
             F.first("side.before", ignorenulls=True).alias("before")))

    def value(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    q, r, c = value("now.q"), value("now.r"), value("now.c")
    q0, r0, c0 = value("before.q"), value("before.r"), value("before.c")
    change = (r - c) - (r0 - c0)
    compared = (q > 0) & (q0 > 0)
    growth = q / F.when(compared, q0)
    effects = {
        "profit_change": change,
        "price_effect": F.when(compared, r - r0 * growth).otherwise(0.0),
        "cost_effect": F.when(compared, c0 * growth - c).otherwise(0.0),
        "volume_effect": F.when(compared, (r0 - c0) * (growth - 1)).otherwise(0.0),
        "range_effect": F.when(compared, 0.0).otherwise(change),
    }
    return (paired.groupBy("business_name", "fiscal_year")
            .agg(F.count("now").alias("sold_now"), F.count("before").alias("sold_before"),
                 *[F.round(F.sum(effect), 6).alias(name) for name, effect in effects.items()])
            .where((F.col("sold_now") > 0) & (F.col("sold_before") > 0))
            .drop("sold_now", "sold_before"))
