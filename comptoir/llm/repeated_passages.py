"""Removal of passages that occur more than once in a corpus.

Every run of ``WINDOW`` words is compared with every other one, in three readings:

1. Each task counts its windows in a count-min sketch, and the sketches are merged. A
   window is counted through its anchor, the least of the hashes of its 8-word runs: equal
   windows have equal anchors, and neighbouring windows mostly share one, so an anchor's
   count is never below a window's count and there are far fewer of them to count.
2. Windows whose estimated count is one are unique and go no further. The others are
   grouped exactly by a 128-bit digest. A task folds its own repeats first and sends each
   digest once, so a passage that a third of all documents share stays small.
3. The documents meet their repeated windows again and lose every word those cover.

The sketch has a fixed size, so broadcasting it is bounded; on a larger corpus it sends
more windows to the exact grouping and never fewer, so no repeat is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from comptoir.llm.rows import boxed, field, in_batches, read_table, row_key, unboxed

WINDOW = 35
GRAM = 8
CELLS = 1 << 27  # counters in each of the sketch's two rows
_PARTS = 64
_BLOCK_WORDS = 400_000
_KNOWN_WORDS = 400_000
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_DIGEST = [("slice", "int"), ("high", "binary"), ("low", "binary"), ("a", "binary"), ("b", "binary"), ("start", "binary"), ("many", "binary")]


class _WordCodes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


def _blocks(texts: pa.Array, codes: _WordCodes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Word codes of consecutive documents laid end to end, with the document and the
    start of every whole window; blocks hold a bounded number of words or one document."""
    lines, lengths, first, held = [], [], 0, 0
    for at in range(len(texts) + 1):
        if at == len(texts) or held >= _BLOCK_WORDS:
            size = np.array(lengths, np.int64)
            words = np.concatenate(lines) if lines else np.zeros(0, np.uint64)
            begins = np.cumsum(size) - size
            doc = np.repeat(np.arange(len(size)), np.maximum(size - window + 1, 0))
            place = np.arange(len(doc)) - np.repeat(*_runs(size, window)) if len(doc) else doc
            if len(doc):
                yield words, first + doc, begins[doc] + place, place
            lines, lengths, first, held = [], [], at, 0
        if at < len(texts):
            words = (texts[at].as_py() or b"").split()
            lines.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
            lengths.append(len(words))
            held += len(words)


def _runs(size: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    count = np.maximum(size - window + 1, 0)
    return np.cumsum(count) - count, count


def rolling(codes: np.ndarray, size: int, base: int) -> np.ndarray:
    """Polynomial hash of every run of ``size`` codes, built by joining shorter runs."""
    total, width = codes, 1
    for bit in bin(size)[3:]:
        total = total[: max(len(total) - width, 0)] * np.uint64(pow(base, width, 1 << 64)) + total[width:]
        width *= 2
        if bit == "1":
            total = total[:-1] * np.uint64(base) + codes[width:]
            width += 1
    return total


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ codes >> np.uint64(29)


def anchors(codes: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the leftmost least run of ``gram`` words in every window."""
    least = _mixed(rolling(codes, gram, _BASES[0]))
    place = np.arange(len(least), dtype=np.int64)
    spread, width = window - gram + 1, 1
    while width < spread:
        step = min(width, spread - width)
        left, right = least[:-step], least[step:]
        place = np.where(left <= right, place[:-step], place[step:])
        least = np.minimum(left, right)
        width += step
    return least, place


def _cells(anchor: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of an anchor in each row of the sketch."""
    low = anchor % np.uint64(cells)
    return low.astype(np.int64), (anchor // np.uint64(cells) % np.uint64(cells)).astype(np.int64) + cells


def _partial_sketch(window: int, cells: int):
    """One task's sketch, as the counters it touched: once, and more than once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = _WordCodes(), []
        for batch in batches:
            for words, _, start, _ in _blocks(batch.column(0), codes, window):
                anchor, place = anchors(words, window)
                place, first = np.unique(place[start], return_index=True)
                seen.extend(_cells(anchor[start][first], cells))
        if not seen:
            return
        touched, times = np.unique(np.concatenate(seen), return_counts=True)
        width = 2 * cells // _PARTS
        edges = np.searchsorted(touched, np.arange(_PARTS + 1) * width)
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                own = (touched[a:b] - part * width).astype(np.uint32)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part], pa.int32()), "once": [own.tobytes()], "again": [own[times[a:b] > 1].tobytes()]}
                )

    return work


def _merged_sketch(cells: int):
    """Add up the counters of each part; only whether a counter passes one is kept."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, sums = 2 * cells // _PARTS, {}
        for batch in batches:
            for part, once, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen, twice = sums.setdefault(part, (np.zeros(width, bool), np.zeros(width, bool)))
                own = np.frombuffer(once, np.uint32)
                twice[own[seen[own]]] = True
                twice[np.frombuffer(again, np.uint32)] = True
                seen[own] = True
        for part, (_, twice) in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    return work


def _digests(window: int, cells: int, slices: int, sketch):
    """Digests of the windows that the sketch holds for repeated, folded per block."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = _WordCodes(), np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            names = [batch.column(i).to_numpy() for i in (1, 2)]
            for words, doc, start, place in _blocks(batch.column(0), codes, window):
                anchor = anchors(words, window)[0][start]
                busy = np.ones(len(start), bool)
                for cell in _cells(anchor, cells):
                    busy &= bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
                at = np.flatnonzero(busy)
                if not len(at):
                    continue
                high = rolling(words, window, _BASES[0])[start[at]]
                low = rolling(_mixed(words), window, _BASES[1])[start[at]]
                doc, place = doc[at], place[at].astype(np.int32)
                order, head, times = _grouped(high, low)
                many = times[np.cumsum(head) - 1] > 1
                local = order[many]
                if len(local):  # repeated within the block: known without asking anyone
                    yield _packed(-1, [high[:0], low[:0], names[0][doc[local]], names[1][doc[local]], place[local], np.zeros(0, bool)])
                sent = order[head]
                slice_ = (anchor[at[sent]] >> np.uint64(20)) % np.uint64(slices)
                by = np.argsort(slice_, kind="stable")
                columns = [high, low, names[0][doc], names[1][doc], place]
                columns = [c[sent[by]] for c in columns] + [(times > 1)[by]]
                own, first = np.unique(slice_[by], return_index=True)
                for s, a, b in zip(own, first, np.append(first[1:], len(by)), strict=True):
                    yield _packed(int(s), [c[a:b] for c in columns])

    return work


def _grouped(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal digests together, where groups begin, and their sizes."""
    order = np.lexsort((low, high))
    h, l_ = high[order], low[order]
    head = np.append(True, (h[1:] != h[:-1]) | (l_[1:] != l_[:-1]))
    return order, head, np.diff(np.append(np.flatnonzero(head), len(order)))


def _packed(slice_: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    names = [name for name, _ in _DIGEST]
    return pa.RecordBatch.from_arrays(
        [pa.array([slice_], pa.int32()), *[pa.array([c.tobytes()], pa.binary()) for c in columns]], names
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the digests of each slice; give the repeated windows of a document as
    ranges of starts. Rows arrive sorted by slice."""
    kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int32, bool)

    def compare(rows: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        high, low, a, b, start, many = (np.concatenate(c) for c in zip(*rows, strict=True))
        if len(high):
            order, head, _ = _grouped(high, low)
            group = np.cumsum(head) - 1
            total = np.bincount(group, 1 + many[order])
            found = order[(total[group] > 1) & ~many[order]]
            a, b, start = a[found], b[found], start[found]
        if not len(start):
            return
        order = np.lexsort((start, b, a))
        a, b, start = a[order], b[order], start[order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (start[1:] > start[:-1] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[first], b[first], start[first], start[last])], ["a", "b", "first", "last"])

    held, slice_ = [], None
    for batch in batches:
        for own, *blobs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and (own != slice_ or own < 0):
                yield from compare(held)
                held = []
            held.append([np.frombuffer(x, kind) for x, kind in zip(blobs, kinds, strict=True)])
            slice_ = own
    if held:
        yield from compare(held)


def _without_repeats(window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, texts, ranges = batch.columns
            kept, words_in, removed = [], [], []
            for text, spans in zip(texts, ranges.to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                cover = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    cover[span["first"]] += 1
                    cover[span["last"] + window] -= 1
                gone = np.cumsum(cover[:-1]) > 0
                left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if spans else words
                kept.append(b" ".join(left).decode())
                words_in.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [rest, pa.array(kept, pa.string()), pa.array(words_in, pa.int32()), pa.array(removed, pa.int32())],
                ["rest", "kept", "n_words", "n_removed"],
            )

    return work


def drop_repeated_passages(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = WINDOW, cells: int = CELLS
) -> DataFrame:
    """Every row of ``docs`` without the words of any ``window``-word passage that also
    starts elsewhere, in the same document or another. ``text`` holds the words that stay,
    joined by one space; ``n_words`` and ``n_removed`` count words before and removed.

    All copies of a passage go, the first included, and passages are judged on the input.
    Words are what lies between ASCII white space. NULL texts have no words; shorter
    texts than a window stay whole. Input columns named like an added one are replaced."""
    spark = docs.sparkSession
    a, b = row_key(F.col(f"`{key}`"), F.col(f"`{text}`"))
    texts = docs.select(F.col(f"`{text}`").cast("binary").alias("text"), a.alias("a"), b.alias("b"))
    partial = in_batches(texts.select("text"), _partial_sketch(window, cells), "part int, once binary, again binary")
    parts = in_batches(partial.repartition(_PARTS, "part"), _merged_sketch(cells), "part int, bits binary").collect()
    bits = np.zeros((_PARTS, 2 * cells // _PARTS // 8), np.uint8)
    for row in parts:  # a fixed number of parts of a fixed size
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    sketch = spark.sparkContext.broadcast(bits.tobytes())

    slices = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = in_batches(texts, _digests(window, cells, slices, sketch), ", ".join(f"{n} {t}" for n, t in _DIGEST))
    # what is already known to be repeated is spread by document instead of by slice
    spread = F.when(F.col("slice") < 0, F.xxhash64("a", "start")).otherwise(F.col("slice"))
    sorted_ = digests.repartition(spread).sortWithinPartitions("slice")
    ranges = in_batches(sorted_, _repeats, "a long, b long, first int, last int")
    ranges = ranges.groupBy("a", "b").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    others = [c for c in docs.columns if c != text]
    a, b = row_key(field("row", key), field("row", text))
    rows = boxed(docs).select(
        F.struct(F.lit(0).alias("_"), *[field("row", c).alias(c) for c in others]).alias("rest"),
        field("row", text).cast("binary").alias("text"),
        a.alias("a"),
        b.alias("b"),
    )
    joined = rows.join(ranges, ["a", "b"], "left").select("rest", "text", "ranges")
    schema = StructType(
        [joined.schema["rest"], StructField("kept", StringType()), StructField("n_words", IntegerType()), StructField("n_removed", IntegerType())]
    )
    cleaned = joined.mapInArrow(_without_repeats(window), schema)
    return unboxed(cleaned, others, {text: F.col("kept"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")}, row="rest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in repeated passages, and a digest
    of what is left."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return left.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_removed").cast("long"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )
