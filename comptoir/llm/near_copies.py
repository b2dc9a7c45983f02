"""Near copies found by SimHash fingerprints.

A document's fingerprint has one bit for each bit position that is set in over half of its
shingles' hashes. Documents are linked when their fingerprints differ in few bits, and
linked documents form groups.

Candidates come from exact blocking: with the 64 bits cut into four blocks, two
fingerprints that differ in at most two bits agree on at least two whole blocks, so they
share one of six keys. Keys that very many different fingerprints share are refined by two
more blocks of the remaining bits, which bounds any group by 65,536 fingerprints. Inside a
key, distances are counted bit-sliced: each bit position is a plane of packed bits over
all fingerprints, and one pass over the planes updates the distances of 64 pairs per word
with carry-save counters. Blocks in which every pair has exceeded the radius are dropped
early.

Equal fingerprints are folded before any comparison, and a task returns links from each
fingerprint to one other of its group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.rows import in_batches, read_table
from comptoir.operators.graph import connected_components
from comptoir.session import materialize

SHINGLE = 3
RADIUS = 2
# Keys shared by more different fingerprints than this are refined.
CROWDED = 4096
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words between ASCII white space,
    shingles of ``shingle`` words joined by a space and hashed with XXH64. A shorter text is
    one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()  # for bytes, both keep to ASCII
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), _SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``id, bits`` for every row: its key and the fingerprint as a signed long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    return in_batches(docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")), work, f"id {kind}, bits long")


def _block_masks(mask: int, blocks: int = 4, shared: int = 2) -> list[int]:
    """Masks of every ``shared`` of the ``blocks`` equal cuts of the bits set in ``mask``."""
    places = [i for i in range(64) if mask >> i & 1]
    cuts = [sum(1 << i for i in part) for part in np.array_split(np.array(places, dtype=object), blocks)]
    return [sum(pair) for pair in combinations(cuts, shared)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Indices ``i < j`` of fingerprints at most ``radius`` bits apart, where row ``i`` is
    compared with the rows up to ``ends[i]`` (exclusive).

    All pairs at one offset ``j - i`` are compared together, 64 to a word."""
    n = len(prints)
    size = -(-n // 64) + 1
    padded = np.zeros(size * 64, np.uint64)
    padded[:n] = prints
    table = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(table.T), axis=1, bitorder="little").view(np.uint64)
    reach = ends - np.arange(n)
    width = (radius + 1).bit_length()
    left, right = [], []
    for offset in range(1, int(reach.max(initial=0))):
        pairs = np.zeros(size * 64, bool)
        pairs[:n] = reach > offset
        open_ = np.packbits(pairs, bitorder="little").view(np.uint64)
        live = np.flatnonzero(open_)
        open_ = open_[live]
        counters = np.zeros((width, len(live)), np.uint64)
        words, shift = divmod(offset, 64)
        for place in range(64):
            plane = planes[place]
            ahead = plane[np.minimum(live + words, size - 1)] >> np.uint64(shift)
            if shift:
                ahead = ahead | plane[np.minimum(live + words + 1, size - 1)] << np.uint64(64 - shift)
            carry = plane[live] ^ ahead
            beyond = np.full(len(live), ~np.uint64(0))
            for level in range(width):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
                beyond &= counters[level] if (radius + 1) >> level & 1 else ~counters[level]
            open_ = open_ & ~beyond
            if place % 8 == 7:
                keep = open_ != 0
                if not keep.any():
                    break
                if not keep.all():
                    live, open_, counters = live[keep], open_[keep], counters[:, keep]
        else:
            word, bit = np.nonzero(np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found = live[word] * 64 + bit
            left.append(found)
            right.append(found + offset)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _star(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least index connected to each of ``n`` items."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _links(radius: int):
    """Compare the fingerprints of each key; rows arrive sorted by mask and key."""

    def compare(mask: np.ndarray, key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        last = np.flatnonzero(np.append((mask[1:] != mask[:-1]) | (key[1:] != key[:-1]), True)) + 1
        ends = np.repeat(last, np.diff(last, prepend=0))
        left, right = close_pairs(bits.view(np.uint64), ends, radius)
        root = _star(len(bits), left, right)
        far = np.flatnonzero(root != np.arange(len(bits)))
        return pa.RecordBatch.from_arrays([pa.array(bits[far]), pa.array(bits[root[far]])], ["a", "b"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3  # the rows of the last key may go on in the next batch
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            if not len(rows[0]):
                continue
            same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            cut = int(np.argmax(same))
            held = [r[cut:] for r in rows]
            if cut:
                yield compare(*[r[:cut] for r in rows])
        if len(held[0]):
            yield compare(*held)

    return work


def close_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``bits``, each once) at most
    ``radius`` bits apart, directly or through others; ``radius`` is 2 at most."""
    if not 0 <= radius <= 2:
        raise ValueError("blocking by two of four blocks finds fingerprints at most 2 bits apart")
    coarse = _block_masks((1 << 64) - 1)

    def keys(masks: list[int]):
        return F.array(*[F.struct(F.lit(_signed(m)).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key")) for m in masks])

    keyed = prints.select("bits", F.explode(keys(coarse)).alias("k")).select("k.mask", "k.key", "bits")
    crowded = keyed.groupBy("mask", "key").count().filter(F.col("count") > CROWDED).select("mask", "key", F.lit(True).alias("crowded"))
    finer = F.lit(None)
    for mask in coarse:
        rest = ~mask & ((1 << 64) - 1)
        finer = F.when(F.col("mask") == _signed(mask), keys([mask | m for m in _block_masks(rest)])).otherwise(finer)
    own = F.array(F.struct("mask", "key"))
    split = (
        keyed.join(crowded, ["mask", "key"], "left")
        .select("bits", F.explode(F.when(F.col("crowded"), finer).otherwise(own)).alias("k"))
        .select("k.mask", "k.key", "bits")
    )
    sorted_ = split.repartition("mask", "key").sortWithinPartitions("mask", "key", "bits")
    return in_batches(sorted_, _links(radius), "a long, b long").distinct()


def near_copy_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``id, bits, component`` for every row of ``docs``: its key, its fingerprint and the
    least key reachable over links between fingerprints at most ``radius`` bits apart.

    NULL texts count as empty, and all texts without words share fingerprint 0. Rows with
    a NULL key form groups like any others, but never name one unless all keys are NULL.
    Columns of ``docs`` other than these two are not read."""
    prints = materialize(fingerprints(docs, key=key, text=text, shingle=shingle))
    unique = prints.groupBy("bits").agg(F.min("id").alias("least"))
    links = close_fingerprints(unique.select("bits"), radius).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    links = materialize(links)
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(ends, links).select(F.col("id").alias("bits"), "component")
    joined = unique.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = joined.groupBy("component").agg(F.min("least").alias("name"))
    named = joined.join(names, "component").select("bits", F.col("name").alias("component"))
    return prints.join(named, "bits").select("id", "bits", "component")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and the group of near copies it belongs to."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
