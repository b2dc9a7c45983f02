"""Quality rules whose cutoffs are certified on labelled documents.

A document fails outright when it has fewer than 50 words or consists mostly of repeated
phrases. Beyond that, each rule rejects documents in which some share (of symbols, of
repeated lines, ...) is above a cutoff. Cutoffs are chosen for each stratum (a language)
from documents labelled good or bad:

* A cutoff is certified if the number of good documents above it is so low that a true
  false-rejection rate beyond the allowed risk would give such a number only with small
  probability, by the exact binomial distribution.
* That probability is divided among all strata and rules, and the risk among the rules. The
  rule that tells most gets most of it, so that some 200 good documents are enough to certify
  a cutoff of that rule. Within a rule, cutoffs are
  tested from the loosest to the tightest up to the first failure, which needs no
  further correction.
* Of the certified cutoffs, the one that best separates bad from good documents is used. A
  rule without a certified cutoff rejects nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.rows import in_batches, read_table, row_key
from comptoir.session import materialize

# Share of a document that each rule looks at.
RULES = {
    "symbols": "n_symbols / word_chars",
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
# How the allowed risk is divided among the rules, in their order.
RISK_SHARES = (0.6, 0.1, 0.1, 0.1, 0.1)
RISK = 0.05  # most good documents of a stratum that the rules together may reject
ERROR = 0.05  # probability that any stratum exceeds it
STEPS = 1000  # cutoffs are multiples of 1 / STEPS

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals")
_WHITE = b" \t\n\r\x0b\x0c"
_INSIDE = bytes(range(0x80, 0xC0))  # bytes that continue a character
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MOST_WORDS = 1 << 21


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def repeated_words(words: list[bytes], numbers: _Numbers) -> int:
    """Words that stand in a run of three words found more than once."""
    if len(words) < 4:
        return 0
    if len(numbers) + len(words) > _MOST_WORDS:
        numbers.clear()
    if len(words) > _MOST_WORDS:  # three numbers no longer fit into one
        runs = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(runs)
        again = np.fromiter((times[run] > 1 for run in runs), bool, len(runs))
    else:
        number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        runs = number[:-2] << 42 | number[1:-1] << 21 | number[2:]
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        again = np.zeros(len(runs), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words), bool)
    for shift in range(3):
        cover[shift : shift + len(again)] |= again
    return int(cover.sum())


def text_counts(text: bytes, numbers: _Numbers) -> tuple[int, ...]:
    """The counts that the rules use, in the order of the columns of ``measured``."""
    words = text.split()
    size = len(text)
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    return (
        len(words),
        len(text.translate(None, _WHITE + _INSIDE)),
        size - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words, numbers),
        len(lines),
        size - len(text.translate(None, b"!?")),
        size - len(text.translate(None, _CAPITALS)),
    )


def measured(docs: DataFrame, *, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """``id, a, b, stratum`` and the counts of every document; ``a, b`` name its row."""
    a, b = row_key(F.col(f"`{key}`"), F.col(f"`{text}`"))
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(
        F.col(f"`{key}`").alias("id"),
        a.alias("a"),
        b.alias("b"),
        F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit("")).alias("stratum"),
        F.col(f"`{text}`").cast("binary").alias("text"),
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for batch in batches:
            counts = np.array([text_counts(t.as_py() or b"", numbers) for t in batch.column(4)], np.int64)
            counts = counts.reshape(-1, len(_COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *map(pa.array, counts)], ["id", "a", "b", "stratum", *_COUNTS]
            )

    return in_batches(rows, work, f"id {kind}, a long, b long, stratum string, " + ", ".join(f"{c} long" for c in _COUNTS))


def most_rejections(n: int, risk: float, error: float) -> int:
    """The largest k for which at most k rejections among ``n`` good documents have
    probability ``error`` at most if the true rate is ``risk``; -1 if there is none."""
    total, k, odds = 0.0, 0, math.log(risk) - math.log1p(-risk)
    log_term = n * math.log1p(-risk)
    while k <= n:
        total += math.exp(log_term)
        if total > error:
            break
        log_term += math.log((n - k) / (k + 1)) + odds if k < n else 0.0
        k += 1
    return k - 1


def _steps(rule: str):
    return F.coalesce(F.ceil(F.least(F.expr(f"try_divide({RULES[rule].replace(' / ', ', ')})"), F.lit(1.0)) * STEPS), F.lit(0))


def certified_cutoffs(shares: DataFrame, labels: DataFrame, *, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum, cutoffs``: for each rule the share, in steps, above which it rejects.

    ``shares`` has ``id``, ``stratum`` and ``shares`` (one number of steps for each rule);
    ``labels`` has ``id`` and ``good``. Rows without a label, or with a NULL one, are not
    used."""
    known = shares.join(labels.filter("good is not null"), "id")
    counts = known.select("stratum", "good", F.posexplode("shares").alias("rule", "step")).groupBy("stratum", "rule", "step")
    counts = counts.agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad"))
    tests = len(RULES) * max(1, shares.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cutoffs = [STEPS] * len(RULES)
        for rule, own in rows.groupby("rule"):
            above = {}
            for side in ("good", "bad"):
                by_step = np.bincount(own["step"], own[side], STEPS + 1)
                above[side] = by_step.sum() - np.cumsum(by_step)
            n_good, n_bad = own["good"].sum(), own["bad"].sum()
            sure = above["good"] <= most_rejections(int(n_good), risk * RISK_SHARES[int(rule)], error / tests)
            gain = np.where(sure, above["bad"] / max(n_bad, 1) - above["good"] / max(n_good, 1), -1.0)
            best = STEPS - int(np.argmax(gain[::-1]))  # the loosest of equally good ones
            cutoffs[rule] = best if gain[best] > 0 else STEPS
        return pd.DataFrame({"stratum": [rows["stratum"].iloc[0]], "cutoffs": [cutoffs]})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoffs array<int>")


def judged(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """For every row of ``docs``: ``id``, ``a`` and ``b`` (see ``row_key``), its counts,
    ``base_failed`` and ``kept``.

    ``labels`` has ``id`` and ``good``. NULL and empty texts have no words and fail. Rows
    without a stratum form one of their own, and strata with few labelled documents are
    judged by the fixed limits alone, as all are if ``labels`` is empty."""
    counts = materialize(measured(docs, key=key, text=text, stratum=stratum))
    shares = counts.withColumn("shares", F.array(*[_steps(rule).cast("int") for rule in RULES]))
    cutoffs = certified_cutoffs(shares, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = F.exists(F.arrays_zip("shares", "cutoffs"), lambda x: x["shares"] > x["cutoffs"])
    return shares.join(cutoffs, "stratum", "left").select(
        "id", "a", "b", *_COUNTS, failed.alias("base_failed"), (~failed & ~F.coalesce(over, F.lit(False))).alias("kept")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang`` and any others) that pass the rules."""
    bad = judged(docs, labels).filter(~F.col("kept")).select("a", "b")
    a, b = row_key(F.col("doc_id"), F.col("text"))
    return docs.join(bad, (a == bad["a"]) & (b == bad["b"]), "left_anti")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled good or bad by people."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    return labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    rows = judged(docs, quality_labels(spark, data_dir))
    return rows.select(F.col("id").alias("doc_id"), *_COUNTS[:5], "base_failed", "kept")
