"""Secrets in texts: known formats, and random-looking strings found by their entropy.

Three formats are matched by pattern: assignments to password-like names, access keys
and long hexadecimal runs. Other candidates are long unbroken runs of key characters. A
window slides over each candidate and its Shannon entropy is kept up to date from the
counts of the character that enters and the one that leaves; a candidate counts as a
secret when some window is as random as the character class of the candidate allows.
Strings on the allow list (identifiers, checksums, alphabets) are left alone.

Everything is a column expression over one text, so no rows move.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.rows import boxed, field, read_table, unboxed

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Least entropy, in bits a character, of some window, by the characters a candidate is made of.
DIGITS_ONLY, HEX_LETTERS, ONE_CASE, MIXED = 9.0, 3.0, 3.7, 3.6

# Long strings that look random and are no secrets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",  # UUID
    r"^(?i:sha(?:1|256|384|512)|md5)[-=]",  # labelled checksum
    r"(?i)abcdefghijklmnop|0123456789",  # alphabets
    r"(?i)example|placeholder|changeme|your[_-]",
    r"^/?(?:[A-Za-z]++[/_-])++[A-Za-z]*+$",  # file paths and joined words
)

_SPANS = "array<struct<start:int,order:int,end:int,text:string>>"
# Arrays are folded in groups of this many elements, since adding one copies the others.
_GROUP = 200
_FAR = 2**31 - 1


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _grouped(values: Column) -> Column:
    """An array cut into arrays of ``_GROUP`` elements."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _GROUP).cast("int"))
    return F.when(F.size(values) > 0, F.transform(numbers, lambda k: F.slice(values, k * _GROUP + 1, _GROUP)))


def running(values: Column, join: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each element of an integer array, ``join`` of ``start`` and all elements up to it.
    ``join`` is associative, like addition or the greater of two."""

    def fold(xs: Column, first: Column) -> Column:
        return F.aggregate(xs, F.array(first), lambda seen, x: F.concat(seen, F.array(join(F.element_at(seen, -1), x))))

    def totals(groups: Column) -> Column:
        wholes = F.transform(groups, lambda g: F.aggregate(g, F.lit(start), lambda a, b: join(a, b)))
        before = F.slice(fold(wholes, F.lit(start)), 1, F.size(groups))
        return F.flatten(F.zip_with(groups, before, lambda g, first: F.slice(fold(g, first), 2, F.size(g))))

    found = _named(values, lambda v: _named(_grouped(v), totals))
    return F.coalesce(found, F.array().cast("array<int>"))


def _earlier(totals: Column, start: int = 0) -> Column:
    """Running values up to, but without, each element."""
    return F.slice(F.concat(F.array(F.lit(start)), totals), 1, F.size(totals))


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` consecutive
    characters of a string without spaces (NULL for shorter ones). The sum of c * log2(c)
    over the character counts c changes only by the character that enters and the one
    that leaves, so the time grows with the length of the string."""
    weight = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    change = F.array(F.lit(0.0), *[F.lit(b - a) for a, b in zip(weight, weight[1:], strict=False)])

    def best(state: Column) -> Column:
        complete = ~F.startswith(state["held"], F.lit(" "))  # nothing left of the padding
        return F.greatest(state["best"], F.when(complete, F.lit(math.log2(window)) - state["sum"] / window))

    def step(state: Column, enters: Column) -> Column:
        held = state["held"]
        kept = F.substring(held, 2, window - 1)
        count = lambda text, char: F.length(text) - F.length(F.replace(text, char))
        gone, here = count(held, F.substring(held, 1, 1)), count(kept, enters) + 1
        return F.struct(
            F.concat(kept, enters).alias("held"),
            (state["sum"] - F.get(change, gone) + F.get(change, here)).alias("sum"),
            best(state).alias("best"),
        )

    start = F.struct(
        F.lit(" " * window).alias("held"), F.lit(weight[window]).alias("sum"), F.lit(None).cast("double").alias("best")
    )
    return F.aggregate(F.split(candidate, ""), start, step, best)


def looks_random(candidate: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a candidate reaches the entropy of its character class and no pattern of
    the allow list fits it."""
    least = (
        F.when(candidate.rlike("^[0-9+/_=-]*$"), DIGITS_ONLY)
        .when(candidate.rlike("^(?:[0-9a-f]*|[0-9A-F]*)$"), HEX_LETTERS)
        .when(candidate.rlike("[a-z]") & candidate.rlike("[A-Z]") & candidate.rlike("[0-9]"), MIXED)
        .when(candidate.rlike("[0-9]"), ONE_CASE)
        .otherwise(DIGITS_ONLY)
    )
    known = F.lit(False)
    for pattern in allowed:
        known = known | candidate.rlike(pattern)
    return F.when(known, False).otherwise(peak_entropy(candidate) >= least)


def with_secrets(docs: DataFrame, *, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every row of ``docs`` with ``secrets``: its spans as structs ``start, order, end,
    text`` sorted by start, then kind (``order`` counts through ``KINDS``). Positions are
    in characters, the end exclusive.

    Matches of one format never overlap; those of different formats may. Spans found by
    entropy never overlap another format's. NULL and empty texts have no secrets, texts may
    be of any length and hold any number of them, and an input column named ``secrets`` is
    replaced."""
    whole = F.coalesce(field("row", text), F.lit(""))
    found = boxed(docs).select(
        "row",
        *[F.regexp_extract_all(whole, F.lit(p), F.lit(0)).alias(k) for k, p in zip(KINDS, _PATTERNS, strict=True)],
    )

    def sizes(order: int) -> Column:
        # the text is split only if it holds a match; each match ends after a gap and its own length
        gaps = F.slice(F.split(whole, _PATTERNS[order]), 1, F.size(KINDS[order]))
        return F.when(F.size(KINDS[order]) > 0, F.zip_with(gaps, KINDS[order], lambda g, t: F.length(g) + F.length(t)))

    sized = found.select("row", *KINDS, *[sizes(i).alias(f"{k}_sizes") for i, k in enumerate(KINDS)])

    def spans(order: int) -> Column:
        kind, own = KINDS[order], F.col(f"{KINDS[order]}_sizes")
        placed = F.zip_with(
            kind,
            running(own, lambda a, b: a + b),
            lambda t, end: F.struct((end - F.length(t)).alias("start"), F.lit(order).alias("order"), end.alias("end"), t.alias("text")),
        )
        return F.when(F.size(own) > 0, placed).otherwise(F.array().cast(_SPANS))

    placed = sized.select("row", *[spans(i).alias(k) for i, k in enumerate(KINDS)])
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 1)) >= 6)
    known = placed.select("row", F.size("entropy").alias("more"), F.array_sort(F.concat(long_enough, "access", "hex", "entropy")).alias("all"))
    # a candidate is free if no known span before it reaches it and the next one starts behind it
    ends = F.transform("all", lambda s: F.when(s["order"] < 3, s["end"]).otherwise(0))
    starts = F.transform(F.reverse("all"), lambda s: F.when(s["order"] < 3, s["start"]).otherwise(_FAR))
    bounds = known.select("row", "more", "all", ends.alias("ends"), starts.alias("starts"))
    reach = _earlier(running(F.col("ends"), F.greatest))
    following = F.reverse(_earlier(running(F.col("starts"), F.least, _FAR), _FAR))
    bounds = bounds.select("row", "more", "all", F.arrays_zip(F.col("all").alias("span"), reach.alias("reach"), following.alias("next")).alias("near"))
    free = F.filter(
        "near",
        lambda n: (n["span"]["order"] < 3)
        | ((n["reach"] <= n["span"]["start"]) & (n["next"] >= n["span"]["end"]) & looks_random(n["span"]["text"], allowed)),
    )
    secrets = F.when(F.col("more") > 0, F.transform(free, lambda n: n["span"])).otherwise(F.col("all"))
    return unboxed(bounds, docs.columns, {"secrets": secrets})


_PATTERNS = (ASSIGNMENT, ACCESS_KEY, HEX_RUN, CANDIDATE)


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mask``; those that overlap or touch by a
    single one. ``secrets`` is a column of ``with_secrets``."""
    ends = running(F.transform(secrets, lambda s: s["end"]), F.greatest)
    near = F.zip_with(secrets, _earlier(ends), lambda s, reach: F.struct(reach.alias("from"), s["start"].alias("to")))
    gaps = F.filter(near, lambda g, i: (i == 0) | (g["to"] > g["from"]))  # what is left before each mask

    def cut(group: Column) -> Column:
        # places are counted from the start of a text, so a group is cut out of its own part of it
        first, last = F.element_at(group, 1)["from"], F.element_at(group, -1)["to"]
        own = lambda p: F.transform(group, lambda g: F.concat(F.substring(p, g["from"] - first + 1, g["to"] - g["from"]), F.lit(mask)))
        return F.array_join(_named(F.substring(text, first + 1, last - first), own), "")

    rest = F.substring(text, F.array_max(F.transform(secrets, lambda s: s["end"])) + 1, F.length(text))
    parts = _named(gaps, lambda g: F.transform(_grouped(g), cut))
    return F.when(F.size(secrets) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its secrets by kind and where they stand."""
    found = with_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda k: F.size(F.filter("secrets", lambda s: s["order"] == k)).cast("long")
    base = span_list(F.filter("secrets", lambda s: s["order"] < 3))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
