"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from tillroll.llm.text import slices

SPACE = "▁"  # stands for a space inside pieces
NONE = 1 << 30  # rank of a pair that is not merged
CACHED = 600_000  # segmented chunks that a task keeps
STEP = 1 << 13  # chunks merged side by side
LONG = 48  # longer stretches without a space are merged one by one
_CHUNK = re.compile(r" *[^ \n]+| +|\n")


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly over their range."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    moved = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[moved + np.arange(len(moved))]


class Runs:
    """Many short arrays, kept in one and found by their number."""

    def __init__(self, kind: type):
        self.values, self.starts, self.lengths = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Append runs, given as joined values and lengths."""
        self.values = np.concatenate([self.values, *(values for values, _ in parts)])
        self.lengths = np.concatenate([self.lengths, *(lengths for _, lengths in parts)])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the numbered runs, one after another, and their lengths."""
        lengths = self.lengths[numbers]
        return _gather(self.values, self.starts[numbers], lengths), lengths


class Usual:
    """Chunks that a task has met, by number: their piece ids when no merge is skipped,
    and what the draws of the merges tried for them depend on besides the key."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__  # new chunks get the next number
        self.ids, self.salts = Runs(np.int32), Runs(np.uint64)

    def number(self, chunks: list[str]) -> tuple[np.ndarray, list[str]]:
        """Numbers of the chunks, and those chunks that are new."""
        if len(self.numbers) > CACHED:
            self.clear()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        return found, list(islice(self.numbers, known, None))

    def add(self, parts: list[tuple]) -> None:
        """Keep ids and salts of the chunks that were new."""
        self.ids.add([ids for ids, _ in parts])
        self.salts.add([salts for _, salts in parts])


class Pieces:
    """Pieces and merges of a SentencePiece BPE model with byte pieces.

    Only the vocabulary is read from the model file, on the driver; workers get
    it with the task.  ``dropout`` is the chance that a candidate merge is
    skipped, decided anew for each stretch of each text by a hash of ``seed``,
    the text's key, the stretch's position, the place in it and the piece that
    the merge would make.
    """

    def __init__(self, model_file: str, dropout: float = 0.1, seed: int = 0):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.dropout, self.seed = dropout, seed
        self.skipped = np.uint64(min(dropout, 1) * (2**64 - 2048))
        self.bytes = {int(names[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so not every text could be restored")
        self.byte_ids = np.array([self.bytes[value] for value in range(256)])
        plain = {name: i for i, name in enumerate(names)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in plain):
            raise ValueError("pieces that span words are not supported")
        self.text = [b""] * size
        for name, i in plain.items():
            self.text[i] = name.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        # Characters that occur only inside longer pieces get numbers after the pieces.
        known = dict(plain)
        for letter in sorted({letter for name in plain for letter in name} - known.keys()):
            known[letter] = len(names) + len(known) - len(plain)
        self.size, self.width = size, len(names) + len(known)
        self.letters = {letter: i for letter, i in known.items() if len(letter) == 1 and letter != SPACE}
        self.letters[" "] = known.get(SPACE, self.width)
        order = sorted(plain.values(), key=lambda i: (-model.get_score(i), i))
        rank = dict(zip(order, range(size)))
        merges = {known[name[:cut]] * self.width + known[name[cut:]]: rank[i]
                  for name, i in plain.items() for cut in range(1, len(name))
                  if name[:cut] in known and name[cut:] in known}
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[pair] for pair in self.pairs.tolist()], np.int64)
        self.made = np.array(order, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray, at: np.ndarray,
             tried: list | None = None) -> np.ndarray:
        """Rank of merging neighbours, ``NONE`` if they form no piece or the merge is skipped.

        With ``tried`` nothing is skipped; what the draws depend on besides the key is added to it.
        """
        pair = left * self.width + right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        rank = np.where(self.pairs[found] == pair, self.ranks[found], NONE)
        if self.dropout:
            with np.errstate(over="ignore"):
                salt = at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + _mix(rank.astype(np.uint64))
                if tried is None:
                    rank[_mix(keys + salt) < self.skipped] = NONE
                else:
                    tried.append((keys[rank < NONE], salt[rank < NONE]))
        return rank

    def _points(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Code points of all chunks and the number of each one's letter (``width``: in no piece)."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        letters, index = np.unique(points, return_inverse=True)
        return points, np.array([self.letters.get(chr(p), self.width) for p in letters], np.int64)[index]

    def merge_long(self, chunk: str, key: int, tried: list | None = None) -> np.ndarray:
        """Letters of one chunk merged from an agenda ordered by rank, then place."""
        _, symbol = self._points([chunk])
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        keys = np.full(n, key, np.uint64)
        first = self.rank(symbol[:-1], symbol[1:], keys[1:], np.arange(1, n), tried)
        symbol, after, before = symbol.tolist(), after.tolist(), before.tolist()
        agenda = [(r, i, symbol[i], i + 1, symbol[i + 1]) for i, r in enumerate(first.tolist()) if r < NONE]
        heapq.heapify(agenda)
        while agenda:
            rank, i, left, j, right = heapq.heappop(agenda)
            if symbol[i] != left or after[i] != j or symbol[j] != right:
                continue  # one of the two has been merged meanwhile
            symbol[i], symbol[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r = int(self.rank(*(np.array([x]) for x in (symbol[a], symbol[b])),
                                      keys[:1], np.array([b]), tried)[0])
                    if r < NONE:
                        heapq.heappush(agenda, (r, a, symbol[a], b, symbol[b]))
        return np.array(symbol)

    def merge(self, chunks: list[str], keys: np.ndarray, tried: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge many chunks side by side: in each step, every chunk takes its best merge.

        Returns symbols, the chunk each belongs to, and its first code point.
        """
        points, symbol = self._points(chunks)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        owner = np.repeat(np.arange(len(chunks)), lengths)
        place = np.arange(len(symbol)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rank = np.full(len(symbol), NONE, np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.rank(symbol[inner], symbol[inner + 1], keys[owner[inner]], place[inner + 1], tried)
        done = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), first)
            open_ = best < NONE << 32
            if not open_.all():
                stay = np.repeat(open_, np.diff(np.append(first, len(symbol))))
                done.append((symbol[~stay], owner[~stay], points[~stay]))
                moved = np.cumsum(stay) - 1
                symbol, owner, place, rank, points = (
                    x[stay] for x in (symbol, owner, place, rank, points))
                best = best[open_]
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            symbol[at] = self.made[best >> 32]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))  # one symbol goes from each chunk before
            symbol, owner, place, rank, points = (x[stay] for x in (symbol, owner, place, rank, points))
            rank[at] = NONE
            left = np.concatenate([at - 1, at])
            left = left[(left >= 0) & (left < len(symbol) - 1)]
            left = left[owner[left] == owner[left + 1]]
            rank[left] = self.rank(symbol[left], symbol[left + 1], keys[owner[left]], place[left + 1],
                                   tried)
        if not done:
            return symbol, owner, points
        symbol, owner, points = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbol[order], owner[order], points[order]

    def segment(self, chunks: list[str], keys: np.ndarray, tried: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks, one after another, and how many each chunk has."""
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        short, long = np.flatnonzero(sizes <= LONG), np.flatnonzero(sizes > LONG)
        symbol, owner, points = self.merge([chunks[i] for i in short.tolist()], keys[short], tried)
        owner = short[owner]
        if len(long):
            merged = [(symbol, owner, points)]
            for i in long.tolist():
                own = self.merge_long(chunks[i], int(keys[i]), tried)
                kept = own >= 0
                merged.append((own[kept], np.full(kept.sum(), i), self._points([chunks[i]])[0][kept]))
            symbol, owner, points = (np.concatenate(x) for x in zip(*merged))
            order = np.argsort(owner, kind="stable")
            symbol, owner, points = symbol[order], owner[order], points[order]
        return self._spelled(symbol, owner, points, len(chunks))

    def _spelled(self, symbol: np.ndarray, owner: np.ndarray, points: np.ndarray,
                 chunks: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and their number in each chunk, with letters that are no piece written as byte pieces."""
        odd = symbol >= self.size
        if odd.any():
            letters = points[odd]
            width = np.ones(len(symbol), np.int64)
            width[odd] = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
            spelled = letters.astype("<u4").tobytes().decode("utf-32-le").encode()
            symbol, owner, odd = (np.repeat(x, width) for x in (symbol, owner, odd))
            symbol[odd] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        return symbol.astype(np.int32), np.bincount(owner, minlength=chunks)

    def _usual(self, chunks: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Piece ids of the chunks when no merge is skipped, and the salts of the merges tried."""
        tried = [(np.zeros(0, np.uint64),) * 2]
        ids = self.segment(chunks, np.arange(len(chunks), dtype=np.uint64), tried)
        owner, salt = (np.concatenate(x) for x in zip(*tried))
        owner = owner.astype(np.int64)
        return ids, (salt[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(chunks)))

    def _redrawn(self, salts: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Places of the chunks of which a merge is skipped under their key."""
        with np.errstate(over="ignore"):
            hit = _mix(np.repeat(keys, sizes) + salts) < self.skipped
        skips = np.concatenate([[0], np.cumsum(hit)])
        ends = np.cumsum(sizes)
        return np.flatnonzero(skips[ends] > skips[ends - sizes])

    def encode(self, texts: list[str | None], keys: list[object], usual: Usual) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and where each text's begin (and the last end).

        ``keys`` (such as ids) and the position of a chunk decide which of its
        merges are skipped.  ``usual`` keeps between calls how chunks are segmented
        when none is; all others are merged one by one.
        """
        listed = [_CHUNK.findall(f" {text}") if text else [] for text in texts]
        chunks = list(chain.from_iterable(listed))
        number, missing = usual.number(chunks)
        usual.add([self._usual(missing[at:at + STEP]) for at in range(0, len(missing), STEP)])
        pool, start, length = [usual.ids.values], usual.ids.starts[number], usual.ids.lengths[number]
        sizes = np.fromiter(map(len, listed), np.int64, len(listed))
        if self.dropout:
            texts_drawn = np.array([xxh64_intdigest(str(key), self.seed) for key in keys], np.uint64)
            place = np.arange(len(chunks)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            with np.errstate(over="ignore"):
                drawn = _mix(np.repeat(texts_drawn, sizes) + _mix(place.astype(np.uint64) + np.uint64(1)))
            used = len(pool[0])
            for at in range(0, len(chunks), 4 * STEP):
                part = slice(at, at + 4 * STEP)
                again = at + self._redrawn(*usual.salts.take(number[part]), drawn[part])
                ids, counts = self.segment([chunks[i] for i in again.tolist()], drawn[again])
                pool.append(ids)
                start[again], length[again] = used + np.cumsum(counts) - counts, counts
                used += len(ids)
        offsets = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(sizes)])]
        return _gather(np.concatenate(pool), start, length), offsets

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces were made from."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


def number_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, and ``copy``: 0, 1, ... for rows that repeat both."""
    own = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return own.withColumn("copy", F.row_number().over(same) - 1)


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Piece ids of every text of ``docs`` (``doc_id``, ``text`` and, if repeated rows
    are to be split differently, ``copy``; see :func:`number_copies`).

    Returns ``doc_id``, ``pieces`` (array of ids), ``n_pieces`` and
    ``restored``: whether decoding the ids gives the text back, character by
    character.  The same seed, id, copy and text always give the same pieces; equal
    words in different places may be split differently.  Empty texts have no
    pieces, null texts have null pieces and count as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = Usual()
        for batch in slices(batches, "text", 2 << 20):
            texts, own = batch.column("text").to_pylist(), shared.value
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "copy"))))
            ids, offsets = own.encode(texts, keys, usual)
            offsets = offsets.tolist()
            restored = [text is None or own.decode(ids[a:b].tolist()) == text
                        for text, a, b in zip(texts, offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(
                pa.array([None if text is None else a for text, a in zip(texts, offsets)] + offsets[-1:],
                         pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(restored, pa.bool_())],
                ["doc_id", "pieces", "restored"])

    copy = F.col("copy") if "copy" in docs.columns else F.lit(0)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), copy.cast("int").alias("copy")) \
        .mapInArrow(encode, "doc_id bigint, pieces array<int>, restored boolean") \
        .select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "restored")
