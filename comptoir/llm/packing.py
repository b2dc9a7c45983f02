"""Packing of documents into training sequences of a fixed length.

Documents are turned into token ids and only those longer than a sequence are cut, so
that all their pieces but the first fill one. What remains is to fill sequences with
pieces of given lengths. Only the number of pieces of each length matters for that, and
that table is never longer than a sequence, so the plan is made from it alone: for the
longest piece left, look for one, two or three lengths that exactly complete the
sequence, and use that combination as often as the counts allow. Where no combination
fits exactly, the largest length that fits goes in and the search goes on for the rest.

Every piece then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from comptoir.llm.rows import boxed, field, read_table, unboxed
from comptoir.llm.token_words import WordIds, rank_encoder, tokenizer_file
from comptoir.session import materialize

CAPACITY = 2048
ENGLISH = "byte_bpe_50k.tiktoken"
END = 0
# Pieces of one length are numbered in groups of about this many.
_GROUP = 20_000


class _Lengths:
    """How many pieces of each length are left, with an index of the sums of two."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64).copy()
        self.there = self.left > 0
        self.pairs = np.zeros(2 * len(counts), np.int64)  # unordered pairs of lengths, by their sum
        for length in np.flatnonzero(self.there):
            self.pairs[length + np.flatnonzero(self.there[: length + 1])] += 1

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
        for length in set(lengths):
            if self.left[length] == 0:
                self.pairs[length + np.flatnonzero(self.there)] -= 1
                self.there[length] = False

    def enough(self, lengths: list[int]) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in set(lengths))

    def exact(self, gap: int, used: list[int]) -> list[int] | None:
        """One, two or three lengths that add up to ``gap``, large ones first."""
        if self.there[gap] and self.enough([*used, gap]):
            return [gap]
        down = self.there[1:gap]
        for a in 1 + np.flatnonzero(down & down[::-1])[::-1]:
            if 2 * a >= gap and self.enough([*used, int(a), int(gap - a)]):
                return [int(a), int(gap - a)]
        for a in 1 + np.flatnonzero(down & (self.pairs[1:gap][::-1] > 0))[::-1]:
            rest = int(gap - a)
            part = self.there[1:rest]
            for b in 1 + np.flatnonzero(part & part[::-1])[::-1]:
                if 2 * b >= rest and self.enough([*used, int(a), int(b), int(rest - b)]):
                    return [int(a), int(b), int(rest - b)]
        return None


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, given how many pieces
    there are of every length from 0 to ``capacity`` (none of length 0)."""
    lengths, plan = _Lengths(counts), []
    for longest in range(capacity, 0, -1):
        while lengths.left[longest]:
            used, gap = [longest], capacity - longest
            while gap:
                found = lengths.exact(gap, used)
                if found is None:
                    fits = [int(x) for x in np.flatnonzero(lengths.there[: gap + 1])[::-1]]
                    found = next(([x] for x in fits if lengths.enough([*used, x])), None)
                if found is None:
                    break
                used += found
                gap -= sum(found)
            times = min(int(lengths.left[x]) // used.count(x) for x in set(used))
            lengths.take(used, times)
            plan.append((used, times))
    return plan


def token_pieces(
    docs: DataFrame, *, text: str = "text", ranks_file: str | None = None, capacity: int = CAPACITY, end: int = END
) -> DataFrame:
    """One row for each piece of a document: the other columns of ``docs``, ``piece``
    (from 0), ``start`` (ids of the document before it), ``length`` and ``ids`` (32-bit
    little-endian). Every document ends with the id ``end``, so an empty or NULL text is
    one piece of one id. Input columns named like an added one are replaced."""
    path = ranks_file or tokenizer_file(ENGLISH)
    others = [c for c in docs.columns if c != text]
    rows = boxed(docs).select(
        F.struct(F.lit(0).alias("_"), *[field("row", c).alias(c) for c in others]).alias("rest"),
        F.coalesce(field("row", text), F.lit("")).alias("text"),
    )
    added = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids", BinaryType())]
    schema = StructType([rows.schema["rest"], *[StructField(n, t) for n, t in added]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = WordIds(rank_encoder(path)), np.uint32(end).tobytes()
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for at, whole in enumerate(batch.column(1)):
                own = known.of(whole.as_py()) + last
                size = len(own) // 4
                cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row.append(at)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(own[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["rest", *[n for n, _ in added]],
            )

    return unboxed(rows.mapInArrow(work, schema), others, {n: F.col(n) for n, _ in added}, row="rest")


def pack(pieces: DataFrame, *, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Every row of ``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence
    of at most ``capacity``. Lengths are between 1 and ``capacity``; any other raises an
    error. Sequences have no gaps. Input columns named like the two are replaced."""
    rows = materialize(boxed(pieces).select("row", field("row", length).cast("int").alias("size"), F.monotonically_increasing_id().alias("id")))
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in rows.groupBy("size").count().collect():  # at most one row for each length
        if size is None or not 0 < size <= capacity:
            raise ValueError(f"a piece has length {size}; lengths are between 1 and {capacity}")
        counts[size] = n
    groups = rows.groupBy("size").agg((F.count(F.lit(1)) / _GROUP + 1).cast("long").alias("groups"))
    grouped = rows.join(F.broadcast(groups), "size").select(
        "row", "size", "id", F.pmod(F.xxhash64("id"), F.col("groups")).alias("group")
    )
    before = {}
    seen = np.zeros(capacity + 1, np.int64)
    for size, group, n in grouped.groupBy("size", "group").count().orderBy("size", "group").collect():
        before[size, group] = int(seen[size])  # one row for each length and _GROUP pieces
        seen[size] += n

    # for each length: from which number on which combination holds its pieces, and where
    places: dict[int, list[tuple[int, int, int]]] = {}
    given, first = np.zeros(capacity + 1, np.int64), 0
    for used, times in plan_sequences(counts, capacity):
        offset = 0
        for size in used:
            places.setdefault(size, []).append((int(given[size]), first, offset))
            given[size] += times
            offset += size
        first += times
    table = {size: np.array(rows_).T for size, rows_ in places.items()}

    numbered = grouped.withColumn("nth", F.row_number().over(Window.partitionBy("size", "group").orderBy("id")) - 1)
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, group, nth = (batch.column(i).to_numpy() for i in (1, 2, 3))
            number = nth + np.fromiter((before[k] for k in zip(size.tolist(), group.tolist(), strict=True)), np.int64, len(size))
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for own in np.unique(size):
                at = np.flatnonzero(size == own)
                since, base, inside = table[int(own)]
                k = np.searchsorted(since, number[at], side="right") - 1
                sequence[at] = base[k] + number[at] - since[k]
                offset[at] = inside[k]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])

    placed = numbered.select("row", "size", "group", "nth")
    placed = placed.mapInArrow(work, StructType([placed.schema["row"], *added]))
    return unboxed(placed, pieces.columns, {f.name: F.col(f.name) for f in added})


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = token_pieces(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
