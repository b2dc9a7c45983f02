"""Ranked lexical search of many queries over a large table of documents.

The inverted index is cut by term and by block of documents. Terms are dealt to owners, the
rare ones to the first, and the queries visit the owners in turn: a bundle of queries
arrives with the scores that its documents have so far, meets the postings that the owner
holds for the same block, adds their contributions and goes on to the next owner. After the
last one, each block gives its best documents for every query, and the best of all blocks
are ranked.

Scores are whole numbers, so they do not depend on the order in which they are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.rows import in_batches, read_table
from comptoir.session import materialize

TOP = 50
OWNERS = 4
BLOCK = 2500  # documents
BUNDLE = 200  # queries, on average
# Shares of the terms, rarest first, up to which each owner but the last goes.
_SHARES = (0.75, 0.92, 0.98)
_FILTER = 1 << 20
_HASH_SEED = 42  # that of Spark's xxhash64
_KNOWN_TERMS = 500_000

# Bytes of words become themselves in lower case, all others a space.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters
    beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms(t))) for t in batch.column(1).to_pylist()]
        row = np.repeat(np.arange(len(found)), [len(own) for own in found])
        words = pa.array([t for own in found for t in own], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), words], ["item", "term"])


class _Wanted(dict):
    """Whether a term may belong to a query, by a bit filter over the hashes of their terms."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __missing__(self, term: bytes) -> bool:
        wanted = bool(self.bits[xxhash.xxh64_intdigest(term, _HASH_SEED) % _FILTER])
        if len(self) < _KNOWN_TERMS:
            self[term] = wanted
        return wanted


def _postings(bits: np.ndarray):
    """For each block of documents a row with their ids and lengths, ascending by id, and one
    for each term with the places of the documents that hold it and how often they do."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Wanted(bits)
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            batch = batch.take(pa.compute.sort_indices(batch.column(1), null_placement="at_start"))
            lengths, docs, times = [], {}, {}
            for at, text in enumerate(batch.column(2)):
                words = terms(text.as_py())
                lengths.append(len(words))
                for term, n in Counter(words).items():
                    if wanted[term]:
                        docs.setdefault(term, []).append(at)
                        times.setdefault(term, []).append(n)
            rows = {
                "block": pa.array([pa.compute.min(batch.column(0)).as_py()] * (len(docs) + 1), pa.int64()),
                "term": pa.array([None, *docs], pa.binary()),
                "docs": pa.array([None, *docs.values()], pa.list_(pa.int32())),
                "times": pa.array([lengths, *times.values()], pa.list_(pa.int64())),
                "ids": pa.array([batch.column(1).to_pylist(), *[None] * len(docs)], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(rows)

    return work


def contribution(times: np.ndarray, measure: np.ndarray, weight: int) -> np.ndarray:
    """What a term adds to the scores of documents, given how often they hold it and their
    length measure (50 for an empty document, 100 for one of mean length)."""
    return weight * (1_000_000_000 * times // (1000 * times + 20 * measure))


def _owner(n_docs: int, n_terms: int, top: int | None):
    """One owner's work on a bundle of queries and a block: add what its postings contribute.
    With ``top``, only the best documents of each query are passed on, by their ids."""

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        block = next(row for row in bundle.to_pylist() if row["ids"] is not None)
        measure = 50 + 50 * np.array(block["scores"], np.int64) * n_docs // max(n_terms, 1)
        scores: dict[object, np.ndarray] = {}
        for item, docs, own, ids in zip(*(bundle.column(n) for n in ("item", "docs", "scores", "ids")), strict=True):
            if not ids.is_valid:
                scores[item.as_py()] = held = np.zeros(len(measure), np.int64)
                held[docs.values.to_numpy()] = own.values.to_numpy()
        for weight, items, docs, times in zip(*(postings.column(n) for n in ("weight", "items", "docs", "times")), strict=True):
            at = docs.values.to_numpy()
            added = contribution(times.values.to_numpy(), measure[at], weight.as_py())
            for item in items.as_py():
                if item not in scores:
                    scores[item] = np.zeros(len(measure), np.int64)
                scores[item][at] += added
        rows = [] if top else [block]
        for item, held in scores.items():
            docs = np.flatnonzero(held)
            ids = None
            if top:
                docs = docs[np.argsort(-held[docs], kind="stable")[:top]]
                ids = [block["ids"][i] for i in docs]
            if len(docs):
                rows.append(block | {"item": item, "docs": docs, "scores": held[docs], "ids": ids})
        return pa.Table.from_pylist(rows, bundle.schema)

    return visit


def search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    top: int = TOP,
) -> DataFrame:
    """The ``top`` documents of each query: ``item, rank, id, score``, from rank 1.

    Documents without a term of the query are left out; equal scores are ordered by id, a
    missing id first. Ids of documents are whole numbers. Rows that share an id are separate
    documents, but queries that share one are taken as a single query with the terms of all.
    NULL and empty texts hold no terms, texts may be of any length, other columns are not
    read, and an empty table on either side gives no rows."""
    column = lambda df, name: F.col(f"`{name}`")
    kind = queries.schema[item].dataType.simpleString()
    asked = queries.select(column(queries, item).alias("item"), column(queries, item_text).cast("binary").alias("text"))
    asked = materialize(in_batches(asked, _query_terms, f"item {kind}, term binary").distinct())
    bits = np.zeros(_FILTER, bool)
    places = asked.select(F.pmod(F.xxhash64("term"), F.lit(_FILTER)).alias("place")).distinct()
    bits[[row.place for row in places.collect()]] = True  # at most as many as the filter has bits

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), column(docs, key).cast("long").alias("id"), column(docs, text).cast("binary").alias("text")
    )
    index = materialize(in_batches(texts, _postings(bits), "block long, term binary, docs array<int>, times array<long>, ids array<long>"))
    blocks, postings = index.filter("term IS NULL"), index.filter("term IS NOT NULL").drop("ids")
    sizes = blocks.select(F.explode("times").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = sizes.docs, sizes.terms or 0

    held = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    asked = materialize(asked.join(held.select("term", "df", weight.alias("weight")), "term"))
    cuts = asked.select("term", "df").distinct().approxQuantile("df", _SHARES, 0.01) or [0] * len(_SHARES)
    owner = sum((F.when(F.col("df") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    n_bundles = asked.select("item").distinct().count() // BUNDLE + 1
    bundle = F.pmod(F.xxhash64("item"), F.lit(n_bundles)).cast("int")
    asked = asked.groupBy("term", "weight", owner.alias("owner"), bundle.alias("bundle")).agg(
        F.collect_list(F.struct("item"))["item"].alias("items")  # no more than the bundle has
    )

    state = f"block long, bundle int, item {kind}, docs array<int>, scores array<long>, ids array<long>"
    bundles = blocks.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle"), F.lit(None).cast(kind).alias("item"), "docs", F.col("times").alias("scores"), "ids"
    )
    for k in range(OWNERS):
        own = postings.join(asked.filter(F.col("owner") == k), "term").select(
            *[F.col(c).alias(c) for c in ("block", "bundle", "weight", "items", "docs", "times")]
        )
        visit = _owner(n_docs, n_terms, top if k == OWNERS - 1 else None)
        bundles = bundles.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle")).applyInArrow(visit, state)

    best = bundles.select("item", F.explode(F.arrays_zip("ids", "scores")).alias("doc")).select("item", "doc.ids", "doc.scores")
    order = Window.partitionBy("item").orderBy(F.col("scores").desc(), F.col("ids").asc_nulls_first())
    ranked = best.select("item", F.row_number().over(order).alias("rank"), F.col("ids").alias("id"), F.col("scores").alias("score"))
    return ranked.filter(F.col("rank") <= top)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark passage, to find contamination of
    the training data."""
    docs, items = read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark", "item_id", "text")
    found = search(docs, items)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
