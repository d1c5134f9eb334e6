"""Sets of saved tables that change together, version by version.

A version lists, for every table, the Parquet folders ("pieces") that hold its
rows.  Saving a change writes new pieces only for the parts of a table that
gain or lose rows and then the new list.  No file is ever overwritten: until
the list is complete, readers see the version before it, also if a run stops
half-way, and versions that were read once stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECES = "array<struct<part:string,folder:string,num_rows:bigint>>"
VERSION = ("version bigint, delivery string, table_name string, schema string, "
           f"rows_removed bigint, rows_added bigint, pieces {PIECES}")
MOST_PIECES = 16  # a part that has gained rows so often is written as one piece again
COPIES_AT_ONCE = 10_000


@dataclass(frozen=True)
class SavedTable:
    """One table of a version: its schema, pieces, and how it differs from the version before."""

    schema: StructType
    pieces: tuple[tuple[str, str, int], ...] = ()
    rows_removed: int = 0
    rows_added: int = 0

    @property
    def num_rows(self) -> int:
        return sum(rows for _, _, rows in self.pieces)


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` has more often than ``old``, or less often (``copies`` below 0)."""
    both = (new.withColumn("copies", F.lit(1).cast("bigint"))
            .unionByName(old.withColumn("copies", F.lit(-1).cast("bigint"))))
    return both.groupBy(*new.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Each row as many times as its ``copies`` say."""
    left = F.col("copies") - F.col("block") * COPIES_AT_ONCE
    return (rows.where("copies > 0")
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(
                (F.col("copies") - 1) / COPIES_AT_ONCE))))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(
                left, F.lit(COPIES_AT_ONCE)))))
            .drop("copies", "block", "copy"))


class TableSet:
    """The newest complete version of the tables saved below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.version, self.tables, self.deliveries = 0, {}, set()
        try:
            versions = spark.read.schema(VERSION).parquet(f"{self.folder}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        applied = versions.select("version", "delivery").distinct().collect()
        if applied:
            self.deliveries = {row.delivery for row in applied}
            self.version = max(row.version for row in applied)
            self.tables = {
                row.table_name: SavedTable(StructType.fromJson(json.loads(row.schema)),
                                           tuple(tuple(piece) for piece in row.pieces),
                                           row.rows_removed, row.rows_added)
                for row in versions.where(F.col("version") == self.version).collect()}

    def read(self, name: str, parts: Iterable[str] | None = None,
             table: SavedTable | None = None) -> DataFrame:
        """Rows of a table, or of some of its parts; other parts' files aren't opened.

        ``table`` may be one that is written but not yet in a version.
        """
        table = table or self.tables[name]
        wanted = None if parts is None else set(parts)
        paths = [f"{self.folder}/{name}/{folder}/part={part}" for part, folder, _ in table.pieces
                 if wanted is None or part in wanted]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def fill(self, name: str, rows: DataFrame, part: Column, gather: bool = False) -> SavedTable:
        """Write all rows of a table that has had none, each once and without a shuffle.

        ``gather`` first brings the rows of a part together, for rows in no order; otherwise
        every task writes a file for each part it holds.
        """
        parted = rows.withColumn("part", part)
        folder = f"written-{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}/{folder}"
        (parted.hint("rebalance", F.col("part")) if gather else parted).write.partitionBy("part").parquet(path)
        counts = self.spark.read.schema(parted.schema).parquet(path).groupBy("part").count().collect()
        pieces = tuple((key, folder, number) for key, number in counts)
        return SavedTable(rows.schema, pieces, 0, sum(number for _, _, number in pieces))

    def change(self, name: str, changes: DataFrame, part: Column) -> SavedTable:
        """Write the pieces that a table needs once ``changes`` are applied.

        ``changes`` holds rows with their ``copies`` (below 0: to be removed),
        ``part`` names the part a row belongs to.  Parts that only gain rows get a
        further piece; parts that lose rows are written anew.
        """
        columns = [column for column in changes.columns if column != "copies"]
        changes = changes.withColumn("part", part).checkpoint()
        old = self.tables.get(name) or SavedTable(changes.select(*columns).schema)
        counts = {row.part: (row.added, row.removed) for row in changes.groupBy("part").agg(
            F.sum(F.greatest("copies", F.lit(0))).alias("added"),
            F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed")).collect()}
        if not counts:
            return SavedTable(old.schema, old.pieces)
        held: dict[str, list[int]] = {}
        for piece_part, _, rows in old.pieces:
            held.setdefault(piece_part, []).append(rows)
        anew = [key for key, (_, removed) in counts.items()
                if removed or len(held.get(key, [])) >= MOST_PIECES]
        rows = repeat_rows(changes.where(~F.col("part").isin(anew)))
        if anew:
            rows = rows.unionByName(self._rewritten(name, changes.where(F.col("part").isin(anew)),
                                                    columns, part, anew))
        folder = f"written-{uuid.uuid4().hex}"
        rows.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(
            f"{self.folder}/{name}/{folder}")
        pieces = [piece for piece in old.pieces if piece[0] not in anew]
        for key, (added, removed) in counts.items():
            rows_there = added - removed + (sum(held.get(key, [])) if key in anew else 0)
            if rows_there:
                pieces.append((key, folder, rows_there))
        return SavedTable(old.schema, tuple(pieces), sum(removed for _, removed in counts.values()),
                          sum(added for added, _ in counts.values()))

    def _rewritten(self, name: str, changes: DataFrame, columns: list[str], part: Column,
                   parts: list[str]) -> DataFrame:
        """All rows of ``parts`` after the changes; only rows like a removed one are counted again."""
        row_hash = F.xxhash64(*columns)
        old = self.read(name, parts).withColumn("part", part).withColumn("row_hash", row_hash)
        removed = changes.where("copies < 0").select(row_hash.alias("row_hash")).distinct()
        counted = (old.join(removed, "row_hash", "left_semi").drop("row_hash")
                   .withColumn("copies", F.lit(1).cast("bigint")).unionByName(changes)
                   .groupBy(*columns, "part").agg(F.sum("copies").alias("copies")))
        return (old.join(removed, "row_hash", "left_anti").drop("row_hash")
                .unionByName(repeat_rows(counted)))

    def commit(self, delivery: str, tables: dict[str, SavedTable]) -> TableSet:
        """Make ``tables`` the newest version, under the name of the delivery that led to it."""
        version = self.version + 1
        rows = [(version, delivery, name, json.dumps(table.schema.jsonValue()), table.rows_removed,
                 table.rows_added, list(table.pieces)) for name, table in tables.items()]
        self.spark.createDataFrame(rows, VERSION).coalesce(1).write.parquet(
            f"{self.folder}/versions/number={version}")
        return TableSet(self.spark, self.folder)
