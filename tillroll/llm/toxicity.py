"""Toxicity scores from a weighted lexicon learned from labelled documents."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.text import slices
from tillroll.session import checkpoint_root

# Letters of other scripts that look like Latin ones, and digits written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "з": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
SUPPORT = 5  # toxic texts that an entry occurs in, at least
EVIDENCE = 19.5  # likelihood ratio that chance exceeds once in 100,000 entries
INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans({
    **{c: " " for c in string.punctuation + string.whitespace + " "},
    **{chr(0xFF41 + i): c for i, c in enumerate(string.ascii_lowercase)},  # full-width letters
    **LOOKALIKES, **DIGITS, **dict.fromkeys(INVISIBLE, ""),
})


def fold(text: str | None) -> str:
    """Lower case with lookalikes and digits as letters; words stand between spaces."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted word beginnings, harmless phrases and the scale that turns sums into scores."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    scale: tuple[float, float, float] = (-1.1, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton over the entries, each after a space, and the exceptions."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f"{fold(phrase).rstrip()} ", (len(fold(phrase).rstrip()) + 1, None))
        if len(found):
            found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """Weight of the longest entry at each word start, except inside harmless phrases."""
    hits: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        if weight is None:
            harmless.append((end - length + 1, end))
        else:
            hits[end - length + 1] = weight  # longer entries of a start end later
    for start, end in harmless:
        for at in [at for at in hits if start <= at < end]:
            del hits[at]
    return hits


def _inputs(total: float, words: int) -> tuple[float, float, float]:
    """Constant, weight found, and weight found per hundred words, both on a log scale."""
    return 1.0, math.log1p(total), math.log1p(100 * total / max(words, 1))


def _fit_scale(rows: list[tuple[float, int, int]]) -> tuple[float, float, float]:
    """Logistic regression of the label on the matched weight, by Newton steps."""
    toxic = sum(label for *_, label in rows)
    beta = np.array([math.log((toxic + 0.5) / (len(rows) - toxic + 1.5)), 0.0, 0.0])
    if not 0 < toxic < len(rows):
        return tuple(beta)
    x = np.array([_inputs(total, words) for total, words, _ in rows])
    y = np.array([label for *_, label in rows], float)
    ridge = np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta = beta + np.clip(step, -2, 2)
    return tuple(float(b) for b in beta)


def _evidence(toxic: int, clean: int) -> Column:
    """Likelihood ratio (G) of an entry's frequencies in both kinds of texts being different."""
    total = toxic + clean
    term = lambda seen, row, size: F.when(seen > 0, seen * F.log(seen * total / (row * size))).otherwise(0.0)
    a, b = F.col("toxic"), F.col("clean")
    return 2 * (term(a, a + b, toxic) + term(b, a + b, clean)
                + term(toxic - a, total - a - b, toxic) + term(clean - b, total - a - b, clean))


def learn_lexicon(docs: DataFrame, labels: DataFrame, trainable: Column | None = None,
                  sample_rows: int = 20_000, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn a :class:`Lexicon` from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0, 1 or null); ``trainable`` restricts the labels used.  The fit uses at
    most ``sample_rows`` labelled ids, chosen by hash.  Entries are word
    beginnings of 4 to 8 letters and whole shorter words that are far more
    frequent in toxic texts than in the others, in ``SUPPORT`` texts at least and
    by more than chance explains (a likelihood-ratio test), however small their
    share of all toxic texts.  Passages that texts copy from each other
    are no evidence, so an entry also needs ``SUPPORT`` different surroundings where texts first use it.  Words that start like an entry but mostly occur in harmless
    texts become exceptions, next to the phrases given in ``exceptions``.
    Without labels of both kinds the lexicon is empty.
    """
    checkpoint_root(docs.sparkSession)
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if trainable is not None:
        chosen = chosen.where(trainable)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("label", "text").distinct().checkpoint()
    size = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for label, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = set(fold(text).split())
                seen[label].update({w[:n] for w in words for n in range(4, 9)} | words)
        for label, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(counts), pa.int32()), pa.array(counts.keys(), pa.string()),
                 pa.array(counts.values(), pa.int64())], ["label", "entry", "n"])

    counts = texts.mapInArrow(starts, "label int, entry string, n bigint").groupBy("entry").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"),
        F.sum(F.col("n") * (1 - F.col("label"))).alias("clean"))
    share = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    found = counts.where((F.col("toxic") >= SUPPORT) & (share >= 8) & (_evidence(toxic, clean) >= EVIDENCE)) \
        .select("entry", F.log(share).alias("weight")).collect() if toxic and clean else []
    listed = {row["entry"] for row in found}

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text in batch.column("text").to_pylist():
                words, first = ["", "", *fold(text).split(), "", ""], {}
                for i, word in enumerate(words[2:-2]):
                    for entry in listed.intersection([word, *(word[:n] for n in range(4, 9))]):
                        first.setdefault(entry, " ".join((*words[i:i + 2], *words[i + 3:i + 5])))
                seen.update(first.items())
            yield pa.RecordBatch.from_pylist([{"entry": e, "around": a} for e, a in seen], pa.schema(
                [("entry", pa.string()), ("around", pa.string())]))

    varied = {row["entry"] for row in texts.where("label = 1").select("text")
              .mapInArrow(surroundings, "entry string, around string").distinct()
              .groupBy("entry").count().where(F.col("count") >= SUPPORT).collect()} if listed else set()
    found = [row for row in found if row["entry"] in varied]
    weights: dict[str, float] = {}
    for row in sorted(found, key=lambda row: (len(row["entry"]), row["entry"])):
        known = [weights[row["entry"][:n]] for n in range(1, len(row["entry"]))
                 if row["entry"][:n] in weights]
        if not known or row["weight"] > known[-1] + 0.7:
            weights[row["entry"]] = row["weight"]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Lexicon(weights).automaton()
        for batch in batches:
            rows = []
            for label, text in zip(*(column.to_pylist() for column in batch.columns)):
                folded = fold(text)
                at = matches(automaton, folded)
                rows.append({"label": label, "words": len(folded.split()), "weights": list(at.values()),
                             "found": [folded[i + 1:folded.index(" ", i + 1)] for i in at]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("label", pa.int32()), ("words", pa.int64()), ("weights", pa.list_(pa.float64())),
                ("found", pa.list_(pa.string()))]))

    sample = texts.mapInArrow(
        hits, "label int, words bigint, weights array<double>, found array<string>").collect()
    uses = {label: Counter(w for row in sample if row["label"] == label for w in set(row["found"]))
            for label in (0, 1)}
    harmless = {word for word, n in uses[0].items()
                if n >= 3 and n / (clean + 1) > uses[1][word] / (toxic + 1)}
    rows = [(sum(w for w, word in zip(row["weights"], row["found"]) if word not in harmless),
             row["words"], row["label"]) for row in sample]
    return Lexicon(weights, frozenset(harmless | set(exceptions)), _fit_scale(rows))


def scorer(lexicon: Lexicon):
    """A function from a text to its toxicity between 0 and 1."""
    automaton = lexicon.automaton()

    def score(text: str | None) -> float:
        folded = fold(text)
        inputs = _inputs(sum(matches(automaton, folded).values()), len(folded.split()))
        total = sum(a * b for a, b in zip(inputs, lexicon.scale))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    return score


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null and empty texts score as texts without a match."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(lexicon)
        for batch in slices(batches, "text"):
            scores = [score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(mark, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(lexicon)
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(
                [score(text) < threshold for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
