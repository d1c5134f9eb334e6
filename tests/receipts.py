"""Hand-made receipts for tests (all names, numbers and businesses are made up).

Thirteen receipts of two businesses pin the pricing and reporting rules:
whole-line discounts, thresholds, two promotions for one product, a zero
quantity step, half cents, ties, null names and missing June months.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll.schema import DELIVERED

A = ("11 111 111 111", "Alder Cafe")
B = ("22 222 222 222", "Birch Bakery")


def _line(name, cost, price, qty):
    return (name, D(cost), D(price), D(qty))


def _promo(product, discount, per):
    return (product, D(discount), per)


def _pay(method, amount):
    return (method, D(amount))


# (number, business, date, cashier, customer, products, promotions, total)
GOLDEN = [
    (1, A, "2030/07/01", "Ann", ("Kim", 5), [_line("Tea", "1", "2.50", "2")], [], "5.00"),
    (2, A, "2030/07/15", "Bob", ("Kim", 10), [_line("Tea", "1", "2.50", "5")],
     [_promo("Tea", "0.20", 2)], "10.00"),
    (3, A, "2030/07/20", "Cat", ("Lee", 15),
     [_line("Cake", "2", "6", "2"), _line("Tea", "1", "3", "1")],
     [_promo("Cake", "0.50", 3)], "15.00"),
    (4, A, "2030/12/05", "Ann", None, [_line("Mint", "0.50", "2.01", "1")],
     [_promo("Mint", "0.50", 1)], "1.01"),
    (5, A, "2031/06/30", "Ann", ("Max", 0), [_line("Tea", "1", "2.50", "2")],
     [_promo("Tea", "1.00", 1)], "0.00"),
    (6, A, "2031/06/10", "Bob", (None, 3), [], [_promo("Tea", "0.10", 1)], "3.00"),
    (7, A, "2031/07/01", "Ann", None, [_line("Cake", "2", "6", "2")],
     [_promo("Cake", "0.10", 1), _promo("Cake", "0.25", 2)], "9.00"),
    (8, A, "2032/06/15", "Dan", None, [_line("Tea", "1", "2.50", "1")],
     [_promo("Tea", "0.20", 0)], "2.00"),
    (9, B, "2030/07/02", "Ann", ("Kim", 10), [_line("Cap", "4", "10", "1")], [], "10.00"),
    (10, B, "2031/07/02", "Eve", ("Joy", 10), [_line("Cap", "4", "10", "1")], [], "10.00"),
    (11, B, "2032/06/02", "Eve", None,
     [_line("Cap", "4", "10", "1"), _line("Cap", "4", "10", "2")],
     [_promo("Cap", "0.10", 2)], "28.00"),
    (12, A, "2032/07/03", "Dan", None, [_line("Tea", "1", "2.50", "1")], [], "2.50"),
    (13, A, "2033/06/03", "Dan", None, [_line("Tea", "1", "2.50", "1")], [], "2.50"),
]


def golden_rows() -> list[tuple]:
    rows = []
    for number, business, date, cashier, customer, products, promotions, total in GOLDEN:
        if number == 2:
            payments = [_pay("Cash", "4.00"), _pay("EFTPOS", "6.00")]
        elif number == 5:
            payments = []
        else:
            payments = [_pay("EFTPOS", total)]
        total_d = D(total)
        rows.append((
            f"R{number:02d}", number, date, business, cashier, 1, customer, products,
            promotions, payments, (total_d / 11).quantize(D("0.01")), total_d,
            f"receipt-{number:02d}.json",
            dt.datetime(*[int(p) for p in date.split("/")], 20, 0, 0),
        ))
    return rows


def golden_docs(spark):
    return spark.createDataFrame(golden_rows(), DELIVERED)
