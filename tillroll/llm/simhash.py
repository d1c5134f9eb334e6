"""Near-duplicate documents by SimHash fingerprints compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components, spanning_links
from tillroll.llm.text import lower_words, slices
from tillroll.session import checkpoint_root

BLOCKS = 4  # fingerprint parts whose set bits are counted apart


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text as a signed integer.

    A bit is set where over half of the shingles' XXH64 values have it.  Texts
    shorter than one shingle count as one; texts without words give zero.
    """
    words = lower_words(text)
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(seed)), ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle: int = 3) -> DataFrame:
    """``id``, ``row`` (a hash of id and text) and ``fingerprint`` of every row of ``docs``."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = [fingerprint(text, shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(marks, pa.int64())],
                ["id", "row", "fingerprint"])

    return docs.select(F.col(id_column).cast("bigint").alias("id"), _row(id_column, text_column).alias("row"),
                       F.col(text_column).cast("binary").alias("text")) \
        .mapInArrow(mark, "id bigint, row bigint, fingerprint bigint")


def _row(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("bigint"), F.col(text_column))


def fingerprint_links(marks: DataFrame, distance: int = 3, tile: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints differing in ``distance`` bits or fewer.

    ``marks`` has a distinct ``fingerprint`` per row.  Fingerprints with the
    same number of set bits in each of four 16-bit blocks form a tile, split
    further where it is large.  One differing bit changes one count by one, so
    tiles whose counts differ by more than ``distance`` in total hold no link
    and are never paired; all other pairs of tiles are compared in full with
    exclusive-or and bit counts, every pair of parts on its own, so that a full tile
    is spread over many tasks.  Of the links in a pair of tiles only a
    spanning set is returned.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF))
              for i in range(BLOCKS)]
    base = 32
    keyed = marks.select("fingerprint", sum(c * base ** i for i, c in enumerate(counts))
                         .cast("int").alias("tile"))
    sizes = keyed.groupBy("tile").agg(F.ceil(F.count("*") / tile).alias("parts"))  # at most 17^4 rows
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = keyed.join(F.broadcast(sizes), "tile").groupBy("tile", part.alias("part")) \
        .agg(F.collect_list("fingerprint").alias("marks"))
    # Each unordered pair of tiles is met from one side only.
    near = [sum(s * base ** i for i, s in enumerate(step))
            for step in product(range(-distance, distance + 1), repeat=BLOCKS)
            if sum(map(abs, step)) <= distance]
    steps = F.array(*[F.lit(n) for n in sorted(n for n in near if n >= 0)])
    pairs = tiles.select("tile", "part", F.col("marks").alias("left"), F.explode(steps).alias("step")) \
        .select((F.col("tile") + F.col("step")).alias("tile"), "step", F.col("part").alias("from"),
                "left") \
        .join(F.broadcast(sizes), "tile") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))) \
        .join(tiles.withColumnRenamed("marks", "right"), ["tile", "part"]) \
        .where((F.col("step") > 0) | (F.col("from") <= F.col("part"))).select("left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            lists = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in batch.columns]
            (left, at), (right, to) = lists
            for row in range(batch.num_rows):
                a, b = left[at[row]:at[row + 1]], right[to[row]:to[row + 1]]
                close = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)) <= distance
                if close.any():
                    i, j = np.nonzero(close)
                    found.append(spanning_links(a[i], b[j]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side), pa.int64()) for side in zip(*found)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group of near-duplicates of every row: ``id``, ``row``,
    ``fingerprint``, ``group`` and ``component``.

    Two rows are linked when their fingerprints differ in ``distance`` bits or
    fewer; ``component`` is the smallest id reachable over links and ``group`` a
    number for what is reachable.  Rows are
    first reduced to distinct fingerprints, so any number of equal texts costs
    one comparison.  Null and empty texts have fingerprint zero and are linked
    with each other; null ids are kept and never name a group that has another
    id; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs, id_column, text_column, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    distinct = distinct.checkpoint()
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    lowest = named.groupBy("group").agg(F.min("first").alias("component"))
    groups = named.join(lowest, "group").select("fingerprint", "group", "component")
    return marked.join(groups, "fingerprint").select("id", "row", "fingerprint", "group", "component")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, columns unchanged, with one row left of each near-duplicate group.

    The row with the smallest id stays (null ids last); of repeated rows, one.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle, distance)
    kept = groups.groupBy("group", "id", "row").count().groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "count")).alias("kept")) \
        .select(F.col("kept.row").alias("row"), F.col("kept.count").alias("copies")).checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), _row(id_column, text_column).alias("row")) \
        .join(kept.select("row"), "row", "left_semi")
    if not kept.where("copies > 1").isEmpty():
        rows = rows.dropDuplicates(["row"])
    return rows.select("doc.*")
