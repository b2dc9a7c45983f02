"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text; where a token of each ends at the same byte, the
text falls into groups. To find these places, the shorter list of ends is looked up in the
longer one by galloping: steps that double from the last hit, then a binary search between
the last two. The common places slice both token lists into groups, and the ranks of a
token's two ends in the other list give the range of tokens that it overlaps.

A space between two words always ends a token of both, so words are aligned one by one and
those that come again are looked up. How many documents hold a pair of linked ids is
counted over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from comptoir.llm.rows import boxed, field, read_table, unboxed
from comptoir.llm.sentence_pieces import MARK, PIECES
from comptoir.llm.token_words import rank_encoding, read_ranks, tokenizer_file
from comptoir.session import materialize

BYTE_PAIRS = "byte_bpe_50k.tiktoken"

_CUT = re.compile(r"(?<! )(?= \S)")
_WHITE_PAIR = re.compile(r"\s\s")
_ROWS = 250
_MOST = 300_000
# Pairs in more than one of this many link rows are joined by broadcast: there are at most so many.
_FREQUENT = 100_000


def ranks_of(ends: np.ndarray, others: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each end, how many of the ascending ``others`` are smaller. The search gallops
    from the place ``start`` on: steps double while they stay below the end, and a binary
    search follows. No end is greater than the last of ``others``."""
    low, step, last = start.copy(), np.ones_like(start), len(others) - 1
    while (below := others[np.minimum(low + step, last)] < ends).any():
        low, step = np.where(below, low + step, low), np.where(below, 2 * step, step)
    high = np.minimum(low + step, last)
    while (low < high).any():
        middle = (low + high) // 2
        below = others[middle] < ends
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


class Alignment(NamedTuple):
    """How two lists of tokens over the same bytes line up: the last token of each group in
    both lists, and all pairs of tokens that share a byte."""

    a_last: np.ndarray
    b_last: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> Alignment:
    """Align two ascending lists of token ends, of which the last are equal. ``a_start``
    holds for each A token the first B token of its word, and ``b_start`` the reverse."""
    if len(b_ends) < len(a_ends):
        b, a, y, x = align(b_ends, a_ends, b_start, a_start)
        return Alignment(a, b, x, y)
    rank = ranks_of(a_ends, b_ends, a_start)
    common = b_ends[rank] == a_ends
    first = np.append(0, (rank + common)[:-1])  # a token overlaps those between the ranks of its two ends
    many = rank - first + 1
    place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
    return Alignment(np.flatnonzero(common), rank[common], np.repeat(np.arange(len(rank)), many), place)


class WordLinks:
    """Alignments of words, found for a block of texts at a time and then looked up by
    number. A word stands for itself and the space before it. When the table is full, the
    half that was learned first stays, which holds most of the frequent words."""

    def __init__(self, ranks_file: str, model_file: str, most: int = _MOST) -> None:
        self.a_encode = rank_encoding(ranks_file).encode_ordinary
        ranks = read_ranks(ranks_file)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_model = SentencePieceProcessor(model_file=model_file)
        pieces = range(self.b_model.get_piece_size())
        self.b_bytes = [self._piece_bytes(i, self.b_model.id_to_piece(i)) for i in pieces]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.most = most
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        # for each word: A tokens, B tokens, groups, whether both give its bytes, links, and the first one's place
        self.counts = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)

    def _piece_bytes(self, i: int, name: str) -> bytes:
        return bytes([int(name[3:5], 16)]) if self.b_model.is_byte(i) else name.replace(MARK, " ").encode()

    def words(self, text: str) -> list[str]:
        """The parts of a text, before which a space is put, that are aligned by themselves."""
        if _WHITE_PAIR.search(text) or text.startswith(" "):
            return [w[1:] for w in _CUT.split(f" {text}") if w]
        return text.split(" ") if text else []

    def _shrink(self) -> None:
        kept = self.most // 2
        self.number = dict(islice(self.number.items(), kept))
        self.groups, self.counts = self.groups[:kept], self.counts[:kept]
        self.links = self.links[: self.counts[-1, 4:].sum()]

    def learn(self, words: set[str]) -> None:
        """Put the words that are not in the table there."""
        if len(self.number) > self.most:
            self._shrink()
        new = [w for w in words if w not in self.number]
        if not new:
            return
        a = [self.a_encode(f" {w}") for w in new]
        b = self.b_model.encode(new, num_threads=1)
        if "" in words and "" in new:  # the model puts no marker before an empty text
            b[new.index("")] = [self.b_model.piece_to_id(MARK)]
        lost = self._lost(new, b)
        for i in lost:
            a[i], b[i] = [], []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(new)) for ids in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_word, b_word = np.repeat(np.arange(len(new)), n_a), np.repeat(np.arange(len(new)), n_b)
        found = align(
            np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]), (np.cumsum(n_b) - n_b)[a_word], (np.cumsum(n_a) - n_a)[b_word]
        )
        n_groups = np.bincount(a_word[found.a_last], minlength=len(new))
        n_links = np.bincount(a_word[found.a_linked], minlength=len(new))
        place = len(self.links) + np.cumsum(n_links) - n_links
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.groups += self._texts(a_ids, b_ids, found, n_groups)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_a > 0, n_links, place], axis=1)])
        self.links = np.concatenate([self.links, a_ids[found.a_linked] << 32 | b_ids[found.b_linked]])

    def _lost(self, words: list[str], b: list[list[int]]) -> list[int]:
        """The words whose bytes the pieces do not give back."""
        back = [b"".join([self.b_bytes[i] for i in ids]) for ids in b]
        return [i for i, (word, own) in enumerate(zip(words, back, strict=True)) if own != f" {word}".encode()]

    @staticmethod
    def _texts(a_ids: np.ndarray, b_ids: np.ndarray, found: Alignment, n_groups: np.ndarray) -> list[str]:
        a, b = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        a_cuts, b_cuts = [0, *(found.a_last + 1).tolist()], [0, *(found.b_last + 1).tolist()]
        groups = [
            f"{','.join(a[i:j])}|{','.join(b[k:m])}" for (i, j), (k, m) in zip(pairwise(a_cuts), pairwise(b_cuts), strict=True)
        ]
        return [";".join(groups[i:j]) for i, j in pairwise([0, *np.cumsum(n_groups).tolist()])]

    def of(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """For each text its numbers of A tokens, B tokens and groups, and its groups as
        text; and the links of all texts: place of the text, pair of ids, and how often.
        A text that one of the tokenizers does not give back has no tokens."""
        words = [self.words(t) for t in texts]
        self.learn({w for own in words for w in own})
        sizes = np.array([len(own) for own in words], np.int64)
        number = np.fromiter((self.number[w] for own in words for w in own), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        counts = self.counts[number]
        totals = np.zeros((len(texts), 3), np.int64)
        np.add.at(totals, text, counts[:, :3])
        lost = np.bincount(text[counts[:, 3] == 0], minlength=len(texts)) > 0
        totals[lost] = 0
        groups = ["" if gone else ";".join([self.groups[self.number[w]] for w in own]) for own, gone in zip(words, lost, strict=True)]

        key, times = np.unique(text[~lost[text]] * len(self.number) + number[~lost[text]], return_counts=True)
        text, number = np.divmod(key, max(len(self.number), 1))
        many, first = self.counts[number, 4], self.counts[number, 5]
        place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        text, pair, times = np.repeat(text, many), self.links[place], np.repeat(times, many)
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        head = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(text)])
        return totals, groups, (text[head], pair[head], np.add.reduceat(times, head) if len(head) else times)


@lru_cache(maxsize=1)
def _word_links(ranks_file: str, model_file: str) -> WordLinks:
    return WordLinks(ranks_file, model_file)


def align_tokens(
    docs: DataFrame, *, text: str = "text", ranks_file: str | None = None, model_file: str | None = None
) -> DataFrame:
    """Every row of ``docs`` with the alignment of its text, before which a space is put,
    under a byte-level vocabulary (A) and a SentencePiece model (B).

    Added are ``n_a, n_b, n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``, ids in
    order) and ``links``: each pair of ids that overlaps somewhere, and how often. NULL and
    empty texts, and those whose bytes a tokenizer does not give back, have no tokens. Texts
    may be of any length; input columns named like an added one are replaced."""
    a_path, b_path = ranks_file or tokenizer_file(BYTE_PAIRS), model_file or tokenizer_file(PIECES)
    rows = boxed(docs).select("row", F.coalesce(field("row", text), F.lit("")).alias("text"))
    link = StructType([StructField(n, t) for n, t in (("a", IntegerType()), ("b", IntegerType()), ("times", LongType()))])
    kinds = {"n_a": LongType(), "n_b": LongType(), "n_groups": LongType(), "groups": StringType(), "links": ArrayType(link)}
    schema = StructType([rows.schema["row"], *[StructField(n, t) for n, t in kinds.items()]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_links(a_path, b_path)
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            totals, groups, (text, pair, times) = known.of(batch.column(1).to_pylist())
            pairs = [pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)), pa.array(times)]
            ends = np.searchsorted(text, np.arange(len(groups) + 1)).astype(np.int32)
            links = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(pairs, ["a", "b", "times"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals.T), pa.array(groups, pa.string()), links], schema.names)

    return unboxed(rows.mapInArrow(work, schema), docs.columns, {n: F.col(n) for n in kinds})


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` with their ``links`` summed up against the whole table.

    A pair of ids counts the rows that hold it linked. ``n_links`` is the number of links of
    the row, ``n_best`` that of links whose count is the highest of their A id (ties
    included), and ``count_sum`` adds up the counts of all links."""
    rest = [c for c in aligned.columns if c != "links"]
    rows = materialize(boxed(aligned).select(
        F.monotonically_increasing_id().alias("id"), F.struct(*[field("row", c).alias(c) for c in rest]).alias("row"), field("row", "links").alias("links")
    ))
    links = rows.select("id", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows"))
    pairs = materialize(counts.join(counts.groupBy("a").agg(F.max("rows").alias("most")), "a"))
    least = (pairs.agg(F.sum("rows")).first()[0] or 0) / _FREQUENT
    # frequent pairs are few, however large the corpus, and hold most links; no other pair is a hot key
    frequent = F.broadcast(pairs.filter(F.col("rows") > least))
    rare = links.join(frequent, ["a", "b"], "left_anti").join(pairs.filter(F.col("rows") <= least), ["a", "b"])
    best = F.when(F.col("rows") == F.col("most"), F.col("times")).otherwise(0)
    sums = (
        links.join(frequent, ["a", "b"]).unionByName(rare).groupBy("id")
        .agg(F.sum("times").alias("n_links"), F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    )
    added = {n: F.coalesce(n, F.lit(0)) for n in ("n_links", "n_best", "count_sum")}
    return unboxed(rows.select("id", "row").join(sums, "id", "left"), rest, added)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how the tokens of both vocabularies line up, and how usual its
    links are in the corpus."""
    aligned = align_tokens(read_table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
