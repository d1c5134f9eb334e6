"""Parts of a receipt reference, written ``<ABN digits>:<yyMMdd>:<sequence>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_month(reference: Column) -> Column:
    """Year and month inside a Reference (``m3104`` for April 2031), ``m`` if it has none.

    They never change for a receipt, whatever date a later version carries.
    """
    return F.concat(F.lit("m"), F.coalesce(
        F.regexp_extract(reference, r"^[^:]*:(\d{4})\d{2}:", 1), F.lit("")))
