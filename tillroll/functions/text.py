"""Cleaning of free text typed at the till."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tender names a till offers, in their canonical spelling.
PAYMENT_METHODS = ["EFTPOS", "Cash", "Credit Card", "Debit Card", "BPAY", "Gift Card"]


def strip_spaces(text: Column) -> Column:
    """Remove white space at both ends (tabs and line breaks included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_payment_method(method: Column) -> Column:
    """Trim a tender name and restore the canonical spelling of a known one,
    so that case and surrounding spaces never split a method; null stays null."""
    trimmed = strip_spaces(method)
    lowered = F.lower(trimmed)
    cleaned = trimmed
    for name in reversed(PAYMENT_METHODS):
        cleaned = F.when(lowered == name.lower(), F.lit(name)).otherwise(cleaned)
    return cleaned
