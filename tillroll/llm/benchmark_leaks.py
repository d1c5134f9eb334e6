"""Passages of test questions and answers inside documents, found by an Aho-Corasick automaton."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.text import slices

AUTOMATON_BYTES = 1 << 20  # benchmark text in one automaton, which takes about 300 times that memory
MAX_BENCHMARK_BYTES = 256 << 20  # benchmark text sent to every task
_KEPT = (string.digits + string.ascii_letters).encode()
_NORMAL = bytes(ord(chr(c).lower()) if c in _KEPT else c if c > 127 else 32 for c in range(256))


def normal_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, lower-cased, digits and characters beyond ASCII."""
    return text.translate(_NORMAL).split() if text else []


def _spaced(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton:
    """Automaton over all runs of ``window`` words of the items, and over shorter items as a whole.

    Each pattern carries its number of words and the ids of the items that it occurs in.
    """
    found: dict[str, tuple[int, set]] = {}
    for name, text in items:
        words = normal_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            run = words[start:start + window]
            found.setdefault(_spaced(run), (len(run), set()))[1].add(name)
    automaton = ahocorasick.Automaton()
    for pattern, value in found.items():
        automaton.add_word(pattern, value)
    if found:
        automaton.make_automaton()
    return automaton


class _Hits:
    """Where patterns occur among the words of one document, and in which items."""

    def __init__(self, words: int):
        self.edges, self.items = np.zeros(words + 1, np.int32), set()

    def add(self, last: int, length: int, items: set) -> None:
        self.edges[last + 1 - length] += 1
        self.edges[last + 1] -= 1
        self.items |= items

    def runs(self) -> np.ndarray:
        """First word of each hit run and the first word after it."""
        inside = np.concatenate([[False], np.cumsum(self.edges) > 0])
        return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def _scan(automaton: ahocorasick.Automaton, words: list[bytes], hits: _Hits | None) -> _Hits | None:
    ends = None
    for end, (length, items) in automaton.iter(_spaced(words)) if len(automaton) and words else ():
        if ends is None:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            hits = hits or _Hits(len(words))
        hits.add(int(np.searchsorted(ends, end)), length, items)
    return hits


def _offsets(text: bytes, runs: np.ndarray) -> list[dict[str, int]]:
    """Runs of words as code point offsets (end exclusive) in the original text."""
    spans = [word.span() for word in re.finditer(rb"[^ ]+", text.translate(_NORMAL))]
    found, at, read = [], 0, 0
    for first, after in runs:
        start, end = spans[first][0], spans[after - 1][1]
        begin = at + len(text[read:start].decode())
        at, read = begin + len(text[start:end].decode()), end
        found.append({"start": begin, "end": at})
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every passage of the benchmark in every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; an item's question and answer may be rows of their own with the
    same id.  A passage is ``window`` consecutive words of one text, or all
    words of a shorter one.  Every text is scanned whole, once.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a passage), ``items`` (ids of the items found, as text, sorted) and
    ``passages`` (start and end of each run of hit words, in code points of the
    original text).  Null texts have no words, nor have texts of punctuation
    alone; items without an id mark words but are not listed; repeated rows
    and ids are kept; an empty benchmark marks nothing; other columns are left
    out.

    The benchmark is sent to every task, so it may hold ``MAX_BENCHMARK_BYTES``
    of text at most; a larger one fails here and has to be searched in parts.
    Beyond ``AUTOMATON_BYTES`` a task builds one automaton after another and
    runs each over the texts it holds.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text")) \
        .where("text is not null").distinct()
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text, more than {MAX_BENCHMARK_BYTES}")
    parts: list[list] = [[]]
    room = AUTOMATON_BYTES
    for name, text in rows.collect():
        if parts[-1] and room < len(text):
            parts.append([])
            room = AUTOMATON_BYTES
        parts[-1].append((name, bytes(text)))
        room -= len(text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = build_automaton(parts[0], window) if len(parts) == 1 else None
        for batch in slices(batches, "text", 4 << 20 if only is not None else 64 << 20):
            texts = batch.column("text").to_pylist()
            words = [normal_words(text) for text in texts]
            hits: list[_Hits | None] = [None] * len(texts)
            for part in parts:
                automaton = build_automaton(part, window) if only is None else only
                hits = [_scan(automaton, own, hit) for own, hit in zip(words, hits)]
            runs = [hit.runs() if hit else np.zeros((0, 2), int) for hit in hits]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                pa.array([int((own[:, 1] - own[:, 0]).sum()) for own in runs], pa.int64()),
                pa.array([sorted(hit.items - {None}) if hit else [] for hit in hits], pa.list_(pa.string())),
                pa.array([_offsets(text, own) if len(own) else [] for text, own in zip(texts, runs)],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=["doc_id", "n_words", "n_hit", "items", "passages"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
                "passages array<struct<start:int,end:int>>")
