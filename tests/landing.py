"""Writers of landing files for tests: receipt rows as JSON documents or CSV records."""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal

from tillroll.schema import DOCUMENT_FIELDS, NESTED_FIELDS

_STRUCT_KEYS = {
    "Business": ["ABN", "Name"],
    "Customer": ["Name", "Points_Earnt"],
    "Products": ["Name", "Cost", "Price", "Quantity"],
    "Promotions": ["Product", "Discount", "Per_Quantity"],
    "Payments": ["Method", "Amount"],
}


class _Numbers(json.JSONEncoder):
    def default(self, o):
        if isinstance(o, Decimal):
            return float(o)
        return super().default(o)


def document(row: tuple, drop: tuple[str, ...] = ()) -> dict:
    """A receipt row (document fields first) as a JSON-ready dict."""
    doc = {}
    for name, value in zip(DOCUMENT_FIELDS, row):
        if name in drop:
            continue
        keys = _STRUCT_KEYS.get(name)
        if keys and value is not None:
            if isinstance(value, list):
                value = [dict(zip(keys, element)) for element in value]
            else:
                value = dict(zip(keys, value))
        doc[name] = value
    return doc


def json_text(row: tuple, pretty: bool = True, drop: tuple[str, ...] = ()) -> str:
    return json.dumps(document(row, drop), cls=_Numbers, indent=4 if pretty else None)


def csv_text(rows: list[tuple]) -> str:
    """Headerless CSV records in document field order, nested fields as JSON text."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    for row in rows:
        doc = document(row)
        cells = []
        for name in DOCUMENT_FIELDS:
            value = doc.get(name)
            if value is None:
                cells.append("")
            elif name in NESTED_FIELDS:
                cells.append(json.dumps(value, cls=_Numbers))
            else:
                cells.append(str(value))
        writer.writerow(cells)
    return out.getvalue()
