"""Exact copies found by sorting the documents by content.

Texts are equal when they are identical after every run of white space is replaced by
one space. The rows are range partitioned on the start of the normalised text and its
digest, with splitters that Spark samples, and sorted externally inside each range, so
equal texts lie next to each other; neighbours are then compared in full.

A text that makes up more than a thousandth of the table would fill one range. There
are fewer than a thousand such texts, so they are counted first (a count per digest,
combined before the shuffle), broadcast, and their rows are dealt over several ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.rows import WHITE, boxed, field, read_table, unboxed

# A text is dealt over several ranges when it holds more than 1/SHARE of all rows.
SHARE = 1000
_HEAD = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL counts as empty."""
    # single spaces are left alone, which gives the same text with fewer replacements
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITE}]{{2,}}|[\\x09-\\x0D]", " ")


def mark_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id`` (the least ``key`` among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    One row of each group has ``kept`` true: the one with the least key, or any one of
    them if that key is repeated. NULL keys come last; a NULL text equals an empty one.
    An empty table gives an empty result. Input columns named like an added one are
    replaced."""
    body = normalised(field("row", text))
    keyed = boxed(docs).select(
        "row",
        field("row", key).alias("id"),
        F.substring(body, 1, _HEAD).alias("head"),
        F.sha2(body.cast("binary"), 256).alias("digest"),
    )
    total = docs.count()
    common = (
        keyed.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
        .filter(F.col("n") * SHARE > total)
        .withColumn("slices", F.ceil(F.col("n") * SHARE / F.lit(max(total, 1))))
    )
    dealt = keyed.join(F.broadcast(common), "digest", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64("id"), F.col("slices")), F.lit(0))
    )
    ranged = dealt.repartitionByRange("head", "digest", "slice").withColumn("body", body)
    equal = Window.partitionBy("head", "digest", "slice", "body").orderBy(F.col("id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = ranged.withColumns(
        {"first": F.first("id").over(whole), "size": F.count(F.lit(1)).over(whole), "place": F.row_number().over(equal)}
    )
    keep = F.when(F.col("n").isNull(), F.col("first")).otherwise(F.col("least"))
    return unboxed(
        marked,
        docs.columns,
        {
            "keep_id": keep,
            "group_size": F.coalesce("n", "size"),
            "kept": F.col("id").eqNullSafe(keep) & (F.col("place") == 1),
            "text_sha256": F.col("digest"),
        },
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH n AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM n
"""
