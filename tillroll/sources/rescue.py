"""Landing files loaded without losing anything that the receipt schema has no room for.

Values of the wrong type and keys outside the schema are taken out of each
document, with the place they were found at, before Spark types the rest.
"""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import DOCUMENT, DOCUMENT_FIELDS
from tillroll.sources.landing import split_records

PARSED = ("path string, document string, rescued_fields array<string>, rescued_values array<string>, "
          "places array<struct<place:string,json_type:string>>")
_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,9})?")
_JSON_TYPES = {str: "string", bool: "boolean", Decimal: "number", dict: "object", list: "array",
               type(None): "null"}


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def parse_document(text: str | None) -> Any:
    """The JSON value in ``text`` with exact numbers; ValueError if it isn't exactly one."""
    try:
        return json.loads(text or "", parse_float=Decimal, parse_int=Decimal, parse_constant=_not_json)
    except (RecursionError, ArithmeticError) as error:
        raise ValueError("nested too deeply, or a number out of all bounds") from error


def json_text(value: Any) -> str:
    """JSON text of a parsed value, numbers exact."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{json_text(own)}" for key, own in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)


def _fitting_number(value: Decimal, kind: T.DataType) -> int | str | None:
    """``value`` as the JSON that Spark reads into ``kind`` exactly, None if it has to be rounded or cut."""
    digits, places = (kind.precision, kind.scale) if isinstance(kind, T.DecimalType) else (19, 0)
    if value.is_zero():
        value = Decimal(0)
    written = "".join(map(str, value.as_tuple().digits))
    last_place = value.as_tuple().exponent + len(written) - len(written.rstrip("0"))
    if value.adjusted() >= digits - places or (value and last_place < -places):
        return None
    if isinstance(kind, T.DecimalType):
        return f"{value:f}"
    bits = 63 if isinstance(kind, T.LongType) else 31
    return int(value) if -2**bits <= value < 2**bits else None


def fit(value: Any, kind: T.DataType, place: str, rescued: dict[str, Any]) -> Any:
    """The part of ``value`` that ``kind`` can hold; the rest goes to ``rescued`` by its place."""
    if value is None:
        return None
    if isinstance(kind, T.StructType) and isinstance(value, dict):
        inside = f"{place}." if place else ""
        rescued |= {inside + key: own for key, own in value.items() if key not in kind.names}
        return {field.name: fit(value[field.name], field.dataType, inside + field.name, rescued)
                for field in kind if field.name in value}
    if isinstance(kind, T.ArrayType) and isinstance(value, list):
        return [fit(own, kind.elementType, f"{place}[{i}]", rescued) for i, own in enumerate(value)]
    if isinstance(kind, T.StringType) and isinstance(value, str):
        return value
    number = isinstance(value, Decimal) and isinstance(kind, T.NumericType)
    fitting = _fitting_number(value, kind) if number else None
    if fitting is None:
        rescued[place] = value
    return fitting


def places_of(value: Any, place: str = "") -> set[tuple[str, str]]:
    """Every place in a document with the type found there; array elements share a place."""
    found = {(place, _JSON_TYPES[type(value)])} if place else set()
    if isinstance(value, dict):
        inside = f"{place}." if place else ""
        found = found.union(*(places_of(own, inside + key) for key, own in value.items()))
    elif isinstance(value, list):
        found = found.union(*(places_of(own, f"{place}[]") for own in value))
    return found


def _cell_value(cell: str, kind: T.DataType) -> Any:
    """What a CSV cell says in a field of ``kind``; the cell itself if it doesn't fit there."""
    if isinstance(kind, T.StringType):
        return cell
    if isinstance(kind, T.NumericType):
        number = Decimal(cell.strip()) if _NUMBER.fullmatch(cell.strip()) else None
        return cell if number is None or _fitting_number(number, kind) is None else number
    try:
        value = parse_document(cell)
    except ValueError:
        return cell
    held = dict if isinstance(kind, T.StructType) else list
    return value if value is None or isinstance(value, held) else cell


def _record_document(record: list[str | None]) -> tuple[dict[str, Any], dict[str, Any]]:
    """A CSV record as a document, and the cells after its last field by their number."""
    fields = len(DOCUMENT_FIELDS)
    return ({field.name: _cell_value(cell, field.dataType)
             for field, cell in zip(DOCUMENT, record) if cell is not None},
            {str(number): cell for number, cell in enumerate(record[fields:], fields + 1) if cell is not None})


def _documents(path: str, body: str | None) -> list[tuple[dict[str, Any], dict[str, Any]]]:
    """Documents of a file with what was rescued from them so far; ValueError if it can't be read."""
    if path.endswith(".csv"):
        return [_record_document(record) for record in split_records(body, strict=False) or []]
    document = parse_document(body)
    if not isinstance(document, dict):
        raise ValueError("not an object")
    return [(document, {})]


def parse_with_rescue(files: DataFrame) -> DataFrame:
    """One row per receipt of the ``.json`` and ``.csv`` landing files.

    Returns ``path``, ``document`` (JSON text that the receipt schema reads
    without loss; null for a file that isn't one JSON object), ``rescued_fields``
    and ``rescued_values`` (places in code point order and the JSON text found
    there) and ``places`` (every place in the document with its JSON type).
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, body in zip(batch.column("path").to_pylist(), batch.column("body").to_pylist()):
                try:
                    documents = _documents(path, body)
                except (ValueError, csv.Error):
                    rows.append((path, None, [], [], []))
                    continue
                for document, rescued in documents:
                    kept = fit(document, DOCUMENT, "", rescued)
                    places = sorted(rescued)
                    rows.append((path, json.dumps(kept), [_sound(place) for place in places],
                                 [json_text(rescued[place]) for place in places],
                                 [{"place": _sound(place), "json_type": kind}
                                  for place, kind in sorted(places_of(document))]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows
                else [pa.array([], kind) for kind in kinds], names=names)

    names = ["path", "document", "rescued_fields", "rescued_values", "places"]
    texts = pa.list_(pa.string())
    kinds = [pa.string(), pa.string(), texts, texts,
             pa.list_(pa.struct([("place", pa.string()), ("json_type", pa.string())]))]
    return (files.where(F.col("path").endswith(".json") | F.col("path").endswith(".csv"))
            .select("path", "body").mapInArrow(parse, PARSED))


def _sound(name: str) -> str:
    """A key without halves of surrogate pairs, which no table can hold."""
    return name.encode("utf-8", "replace").decode()


def rescued_receipts(parsed: DataFrame) -> DataFrame:
    """Typed receipts of :func:`parse_with_rescue` with what was rescued beside them."""
    document = F.from_json("document", DOCUMENT, {"mode": "FAILFAST"})
    return (parsed.where(F.col("document").isNotNull()).withColumn("doc", document)
            .select("doc.*", "path", "rescued_fields", "rescued_values"))


def place_types(parsed: DataFrame) -> DataFrame:
    """Each place found in the documents with its JSON types and the files that have them."""
    found = parsed.select("path", F.explode("places").alias("found")).select("path", "found.*").distinct()
    return found.groupBy("place", "json_type").agg(F.count(F.lit(1)).alias("num_files"))
