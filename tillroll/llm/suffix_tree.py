"""Language-model scores from a probabilistic suffix tree over characters."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.text import lower_words, slices
from tillroll.session import checkpoint_root

END = b"\n"  # ends a text; it cannot occur inside one, as words hold no white space
DEPTH = 5  # longest context, in bytes
DISCOUNT = 0.5
MOST_HELD = 1 << 20  # words, or four times as many contexts, that a task counts before it hands them on
PARTS = 1021  # shares of the tree; all contexts that end with the same two bytes are in one


def symbols(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the start of each text in it.

    Words are joined by one space; each text ends with ``END`` and is preceded
    by ``depth`` more of them, so no context reaches into the text before.
    """
    parts = [END * depth + b" ".join(words) + END for words in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.frombuffer(b"".join(parts), np.uint8), starts


def _scored(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Mask of the symbols that belong to a text."""
    mask = np.ones(len(data), bool)
    mask[(starts[:, None] + np.arange(depth)).ravel()] = False
    return mask


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _grams(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of the texts behind its ``depth`` last bytes, as one number, and where each text starts."""
    data, starts = symbols(texts, depth)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    grams = np.ndarray(len(data), ">i8", padded, strides=(1,)).astype(np.int64)  # the 8 bytes up to each
    return _last(grams[_scored(data, starts, depth)], depth + 1), starts - depth * np.arange(len(starts))


def _last(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each."""
    return grams & ((1 << 8 * size) - 1)


def count_contexts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often each symbol follows each context of up to ``depth`` bytes.

    ``docs`` has a binary column ``text``.  Returns ``size`` (bytes of the
    context), ``context`` (its bytes packed in a number), ``symbol`` and ``n``,
    summed within each task for up to four times ``MOST_HELD`` at once, so that
    its memory doesn't grow with its input.
    """
    most = 4 * MOST_HELD

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in slices(batches, "text", 2 << 20):
            grams, _ = _grams(list(map(lower_words, batch.column("text").to_pylist())), depth)
            waiting.append(np.unique(grams, return_counts=True))
            if sum(len(k) for k, _ in waiting) > most // 2:
                keys, counts = _summed(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))
                waiting = []
                if len(keys) > most:
                    yield from shorter(keys, counts)
                    keys, counts = keys[:0], counts[:0]
        yield from shorter(*_summed(*(np.concatenate(x) for x in zip((keys, counts), *waiting))))

    def shorter(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for size in range(depth, -1, -1):
            keys, counts = _summed(_last(keys, size + 1), counts)
            for at in range(0, len(keys), 1 << 16):
                part = keys[at:at + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), size, np.int32)), pa.array(part >> 8),
                     pa.array((part & 255).astype(np.int32)), pa.array(counts[at:at + (1 << 16)])],
                    ["size", "context", "symbol", "n"])

    return docs.select("text").mapInArrow(count, "size int, context bigint, symbol int, n bigint")


def _smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances from counts (a row per context), discounted towards those after the shorter context."""
    total = counts.sum(1, keepdims=True)
    spare = np.where(total > 0, DISCOUNT * (counts > 0).sum(1, keepdims=True), 1) / np.maximum(total, 1)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + spare * shorter


@dataclass(frozen=True)
class SuffixTree:
    """The top of the tree: log10 chance of each byte (column) after each byte (row)."""

    log10: np.ndarray


def learn_tree(docs: DataFrame) -> SuffixTree:
    """Learn the contexts of one byte from every text of ``docs`` (binary column ``text``).

    There are 256 of them whatever the corpus, and all are retained.  Longer
    contexts grow in number with the corpus: each :class:`Branch` holds a share.
    Distributions are smoothed by absolute discounting towards the suffix's
    distribution, and at the root towards equal chances for all 256 bytes, so
    every text has a probability above zero.
    """
    rows = count_contexts(docs, 1).where("size = 1") \
        .groupBy("context", "symbol").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((256, 256))
    counts[rows.column("context").to_numpy(), rows.column("symbol").to_numpy()] = rows.column("n").to_numpy()
    root = _smoothed(counts.sum(0, keepdims=True), np.full((1, 256), 1 / 256))
    return SuffixTree(np.log10(_smoothed(counts, root)))


class Branch:
    """All contexts of two bytes or more that end with certain bytes, below the top of the tree.

    ``grams`` are the distinct symbols behind their ``depth`` last bytes in the
    training texts, ``counts`` how often each occurs.  A context is retained,
    however rare, when its next-symbol distribution diverges from that of its
    suffix by ``divergence`` bits or more and by more than it costs to state
    its own frequencies (so rare contexts need clearer evidence), or when a
    longer retained context ends with it.
    """

    def __init__(self, top: SuffixTree, grams: np.ndarray, counts: np.ndarray, depth: int, divergence: float):
        self.top = 10 ** top.log10
        self.levels = []
        for size in range(2, depth + 1 if len(grams) else 2):
            own, n = _summed(_last(grams, size + 1), counts)
            contexts, row, kinds = np.unique(own >> 8, return_inverse=True, return_counts=True)
            total = np.bincount(row, n)
            spare = DISCOUNT * kinds / total
            if self.levels:
                above = self.levels[-1]
                shorter = above[1][np.searchsorted(above[0], _last(own, size))]
            else:
                shorter = self.top[_last(own >> 8, 1), _last(own, 1)]
            share = n / total[row]
            gain = np.bincount(row, share * np.log2(share / shorter))
            keep = gain >= np.maximum(divergence, kinds * np.log2(total + 1) / total)
            self.levels.append((own, (n - DISCOUNT) / total[row] + spare[row] * shorter, contexts, spare, keep))
        for size in range(depth, 2, -1) if self.levels else ():  # a retained context keeps its suffixes
            (*_, longer, _, kept), (*_, contexts, _, keep) = self.levels[size - 2], self.levels[size - 3]
            keep[np.searchsorted(contexts, _last(longer[kept], size - 1))] = True

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 chance of each symbol given the longest retained suffix of the bytes before it."""
        chance = found = self.top[_last(grams >> 8, 1), _last(grams, 1)]
        for size, (own, chances, contexts, spare, keep) in enumerate(self.levels, 2):
            wanted = _last(grams, size + 1)
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            row = np.minimum(np.searchsorted(contexts, wanted >> 8), len(contexts) - 1)
            known = contexts[row] == wanted >> 8
            chance = np.where(own[at] == wanted, chances[at], np.where(known, spare[row], 1) * chance)
            found = np.where(known & keep[row], chance, found)
        return np.log10(found)


def _finder(keys: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Finds the values of given keys by hash, or by binary search where another key took the slot."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]

    def slot(wanted: np.ndarray) -> np.ndarray:
        return (wanted * np.int64(0x1E3779B97F4A7C15)).view(np.uint64) >> np.uint64(42)

    def find(wanted: np.ndarray) -> np.ndarray:
        at = slots[slot(wanted)]
        missed = np.flatnonzero(keys[at] != wanted)
        at[missed] = np.searchsorted(keys, wanted[missed])
        return values[at]

    slots = np.zeros(1 << 22, np.int32)
    slots[slot(keys)] = np.arange(len(keys))
    return find


def _split(grams: np.ndarray, *values: np.ndarray) -> tuple[pa.Array, ...]:
    """The part of the tree that each gram needs, and lists of the grams and their values for each part."""
    part = (_last(grams >> 8, 2) % PARTS).astype(np.int16)
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    offsets = pa.array([*first, len(grams)], pa.int32())
    return pa.array(parts, pa.int32()), *(pa.ListArray.from_arrays(offsets, pa.array(x[order]))
                                          for x in (grams, *values))


def symbol_chances(texts: DataFrame, top: SuffixTree, depth: int = DEPTH, divergence: float = 0.01) -> DataFrame:
    """Log10 chance under the whole tree of every symbol that a block of texts holds.

    ``texts`` has ``text`` (binary), ``held_out`` and ``block``.  Returns
    ``block``, ``grams`` (distinct symbols behind their ``depth`` last bytes)
    and ``logs``, several rows a block.  The tree is never gathered: blocks
    list their grams by part, and the task of a part first sums the training
    counts (rows without a block, sorted to the front), then answers each block.
    """
    most = 4 * MOST_HELD

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, block = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in (part for whole in batches for part in slices(iter([whole]), "text")):
            block = batch.column("block")[0].as_py()
            own, starts = _grams(list(map(lower_words, batch.column("text").to_pylist())), depth)
            learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            own = own << 1 | np.repeat(learnt, np.diff(starts, append=len(own)))
            own, n = np.unique(own, return_counts=True)
            grams, counts = _summed(np.concatenate([grams, own >> 1]), np.concatenate([counts, n * (own & 1)]))
            if len(grams) > most:
                yield from handed(block, grams, counts)
                grams, counts = grams[:0], counts[:0]
        yield from handed(block, grams, counts)

    def handed(block: int, grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = counts > 0
        part, own, n = _split(grams[known], counts[known])
        yield pa.RecordBatch.from_arrays([part, pa.nulls(len(part), pa.int32()), own, n], schema=lists)
        part, own = _split(grams)
        yield pa.RecordBatch.from_arrays([part, pa.array([block] * len(part), pa.int32()), own,
                                          pa.array([[]] * len(part), lists.field("n").type)], schema=lists)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = branch = None
        for batch in batches:
            parts = batch.column("part").to_numpy()
            edges = [0, *np.flatnonzero(np.diff(parts)) + 1, len(parts)]
            for start, stop in zip(edges, edges[1:]):
                if start < stop and parts[start] != part:
                    part, branch, held = parts[start], None, (np.zeros(0, np.int64), np.zeros(0, np.int64))
                rows = batch.slice(start, stop - start)
                counted = rows.column("block").null_count
                if counted:
                    held = _summed(*(np.concatenate([x, rows.column(c)[:counted].flatten().to_numpy()])
                                     for x, c in zip(held, ("grams", "n"))))
                if counted < len(rows):
                    branch = branch or Branch(top, *held, depth, divergence)
                    own = rows.column("grams")[counted:]
                    grams = own.flatten()
                    offsets = np.cumsum([0, *own.value_lengths().to_numpy()], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("block")[counted:], pa.ListArray.from_arrays(offsets, grams),
                         pa.ListArray.from_arrays(offsets, branch.log10(grams.to_numpy()).astype(np.float32))],
                        ["block", "grams", "logs"])

    lists = pa.schema([("part", pa.int32()), ("block", pa.int32()),
                       ("grams", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
    return texts.groupBy("block") \
        .applyInArrow(listed, "part int, block int, grams array<bigint>, n array<bigint>") \
        .repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first()) \
        .mapInArrow(answered, "block int, grams array<bigint>, logs array<float>")


def score_documents(docs: DataFrame, block_bytes: int = 24 << 20, depth: int = DEPTH,
                    divergence: float = 0.01) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``, ``held_out``), learning from the others.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed single-word frequencies)
    and ``score`` (log10 probability under the suffix tree, see :class:`Branch`).
    Null and empty texts hold the end alone; null ids are kept.

    Word frequencies are counted over the whole corpus and never gathered in
    one place: texts are dealt into blocks of about ``block_bytes``, and each
    block is joined with the frequencies of its own words and with the tree's
    chances of its own symbols.  A task lists the words of all blocks,
    ``MOST_HELD`` at once, as their number grows with the corpus.
    """
    most = MOST_HELD
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"),
                         F.coalesce("held_out", F.lit(False)).alias("held_out"))
    checkpoint_root(spark)
    top = learn_tree(source.where(~F.col("held_out")))
    size = source.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    texts = source.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))
                              .cast("int"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {}
        held = 0
        for batch in slices(batches, "text"):
            for text, block, held_out in zip(*(c.to_pylist() for c in batch.columns)):
                counts = found.setdefault(block, Counter())
                own = [*lower_words(text), END]
                held -= len(counts)
                if held_out:
                    counts.update(dict.fromkeys(own, 0))
                else:
                    counts.update(own)
                held += len(counts)
                if held > most:
                    yield from flush(found)
                    found, held = {}, 0
        yield from flush(found)

    def flush(found: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for block, counts in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(counts), pa.int32()), pa.array(counts.keys(), pa.binary()),
                 pa.array(counts.values(), pa.int64())], ["block", "word", "n"])

    listed = texts.select("text", "block", "held_out") \
        .mapInArrow(words, "block int, word binary, n bigint")
    known = listed.groupBy("word").agg(F.sum("n").alias("n"), F.collect_set("block").alias("blocks")) \
        .checkpoint()
    total, kinds = known.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = math.log10(total + 0.5 * (kinds + 1))

    def score(groups: tuple[pa.Table, pa.Table]) -> pa.Table:
        texts, both = groups
        chance = _finder(*(pc.list_flatten(both.column(c)).to_numpy() for c in ("grams", "logs")))
        counts = both.filter(pc.is_valid(both.column("word")))
        known = counts.column("n").to_numpy()
        logs = dict(zip(counts.column("word").to_pylist(), np.log10(known + 0.5).tolist()))
        unseen = math.log10(0.5)
        out = []
        for batch in slices(texts.select(["doc_id", "text", "held_out"]).to_batches(), "text", 1 << 20):
            tokens = list(map(lower_words, batch.column("text").to_pylist()))
            values = [np.fromiter(map(logs.__getitem__, own + [END]), float) for own in tokens]
            own, starts = _grams(tokens, depth)
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array([len(v) for v in values], pa.int64()),
                 pa.array([int((v > unseen + 1e-9).sum()) for v in values], pa.int64()),
                 pa.array([total] * len(values), pa.int64()),
                 pa.array([float(v.sum() - floor * len(v)) for v in values], pa.float64()),
                 pa.array(np.add.reduceat(chance(own), starts, dtype=np.float64), pa.float64())], schema=result))
        return pa.Table.from_batches(out, result)

    result = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])
    per_block = known.select("word", "n", F.explode("blocks").alias("block"))
    chances = symbol_chances(texts, top, depth, divergence)
    # Empty lists, as Arrow takes longer for each null list in a row.
    both = per_block.withColumns({"grams": F.array().cast("array<bigint>"), "logs": F.array().cast("array<float>")}) \
        .unionByName(chances, allowMissingColumns=True)
    return texts.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(
        lambda texts, counts: score((texts, counts)),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")
