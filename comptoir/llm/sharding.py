"""Uniform shuffle of a table into shards of exact size.

Every row is equally likely to land in any place of any shard, and the shards' row counts
differ by one at most. The number of rows that each partition sends to each shard is
drawn first, from the multivariate hypergeometric distribution that a uniform shuffle
implies; this matrix is all the Spark driver sees. Each partition then permutes its rows and
deals them out by its row of the matrix, and each shard permutes what it received.

All random choices are hashes of a seed and a row's stored position, so a task that runs
again after a lost executor makes the same choices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.rows import boxed, read_table, unboxed
from comptoir.operators.keys import ordered_positions
from comptoir.session import materialize

SHARDS = 24
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits
_DRAWN = 10**9  # the generator draws from fewer items than this


def exchange_matrix(partitions: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard in a uniform shuffle; the sums are the
    sizes given."""
    rng, room = np.random.default_rng(seed), np.array(shards, np.int64)
    matrix = np.zeros((len(partitions), len(shards)), np.int64)
    for at, size in enumerate(partitions):
        if room.sum() < _DRAWN:
            matrix[at] = rng.multivariate_hypergeometric(room, size)
        else:  # the same law: as many different free places as the partition has rows
            places = np.zeros(0, np.int64)
            while len(places) < size:
                more = rng.integers(0, room.sum(), size - len(places))
                places = np.unique(np.concatenate([places, more]))
            matrix[at] = np.diff(np.searchsorted(places, np.append(0, np.cumsum(room))))
        room -= matrix[at]
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with ``shard`` (from 0) and ``slot``, its place there (from 0,
    without gaps).

    NULLs, equal rows and repeated keys make no difference: rows are told apart by where
    they are stored. With fewer rows than shards, the last shards stay empty. Input
    columns named like the two are replaced."""
    spark = docs.sparkSession
    rows = materialize(boxed(docs).withColumn("id", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("id", _LOCAL_BITS))
    parts = [(r["part"], r["count"]) for r in rows.groupBy("part").count().orderBy("part").collect()]
    total = sum(n for _, n in parts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = exchange_matrix([n for _, n in parts], sizes, seed)
    dealt = [(part, [int(x) for x in np.cumsum(row)]) for (part, _), row in zip(parts, matrix, strict=True)]
    edges = spark.createDataFrame(dealt, "part long, edges array<long>")

    mixed = Window.partitionBy("part").orderBy(F.xxhash64("id", F.lit(seed)), "id")
    sent = rows.withColumn("nth", F.row_number().over(mixed)).join(edges, "part")
    sent = sent.select("row", "id", F.size(F.filter("edges", lambda e: e < F.col("nth"))).alias("shard"))
    again = F.xxhash64("id", F.lit(seed + 1))
    placed = ordered_positions(sent, [F.col("shard"), again, F.col("id")], "place")
    before = F.array(*[F.lit(int(x)) for x in np.cumsum([0, *sizes[:-1]])])
    slot = F.col("place").cast("long") - 1 - F.get(before, F.col("shard"))
    return unboxed(placed, docs.columns, {"shard": F.col("shard"), "slot": slot})


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, with its stored size and a checksum."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    raw = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return shuffle_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
