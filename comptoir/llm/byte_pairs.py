"""Byte-level BPE encoding in linear time, and decoding.

Short pieces are merged pair by pair, all new pieces of a block of texts at once: each step
makes the next merge in every piece.

A long piece is covered with tokens from the left instead: an Aho-Corasick automaton finds
the longest token at each byte, which is tried before the shorter ones it begins with. A
sequence of tokens is the one merging would give exactly when every two neighbours are
compatible, that is, when merging the bytes of the two gives just these two tokens. That is
remembered for each pair. A position from which no way led on is not tried again, so the
time grows with the length of the piece.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from comptoir.llm.rows import boxed, field, read_table, unboxed
from comptoir.llm.token_words import SPLIT_PATTERN, read_ranks, tokenizer_file, words_of

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
_ROWS = 500
_SHORT = 64  # most bytes of a piece that is merged pair by pair
_BORDER = "\u0100"  # no byte, so no token goes past it
_NEVER = 1 << 62  # comes after every merge


def merge_pairs(piece: bytes, ranks: dict[bytes, int], least: int = 1) -> list[bytes]:
    """Plain BPE: join the neighbours with the lowest rank, leftmost first, until none
    can be joined or ``least`` parts are left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > least:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairs:
    """Encodes texts by the ranks of a trained vocabulary: it holds every single byte, and
    the two parts of any other token have lower ranks than the token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)  # one character a byte
        self.automaton.make_automaton()
        self.prefix: dict[int, int | None] = {}
        self.edge: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.compatible = lru_cache(maxsize=1 << 17)(self._compatible)
        self.split = regex.compile(SPLIT_PATTERN).findall
        border = max(self.tokens) + 1
        self.letters = np.array([*(ranks[bytes([i])] for i in range(256)), border])
        halves = ((t[:n], t[n:], i) for t, i in ranks.items() for n in range(1, len(t)))
        merges = sorted((ranks[a] << 32 | ranks[b], i) for a, b, i in halves if a in ranks and b in ranks)
        self.merges, self.merged = np.array([*merges, (_NEVER, 0)]).T.copy()

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end (0: the first, -1: the last) of a token while it is merged,
        each with the rank of the merge that ends it."""
        if (token, side) not in self.edge:
            part, until, parts = self.tokens[token], len(self.ranks), []
            while True:
                parts.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], merge_pairs(part, self.ranks, 2)[side]
            self.edge[token, side] = parts
        return self.edge[token, side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives the two again: no merge across
        the border comes before those that end its parts. Of equal merges, the left one is
        first."""
        for a, a_until in self._edge(left, -1):
            for b, b_until in self._edge(right, 0):
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a beginning of ``token``."""
        if token not in self.prefix:
            whole = self.tokens[token]
            found = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self.prefix[token] = next((t for t in found if t is not None), None)
        return self.prefix[token]

    def _covered(self, text: str) -> list[int]:
        """Ids of a long piece, which is given one character a byte."""
        size, tokens, longest_at = len(text), self.tokens, self.automaton.iter_long
        chosen, at, token = [], 0, next(longest_at(text))[1]
        dead = set()  # places from which no way leads to the end
        while True:
            while token is None:
                dead.add(at)
                last = chosen.pop()
                at -= len(tokens[last])
                token = self._shorter(last)
            end = at + len(tokens[token])
            if end in dead or (chosen and not self.compatible(chosen[-1], token)):
                token = self._shorter(token)
                continue
            chosen.append(token)
            if end == size:
                return chosen
            at, token = end, next(longest_at(text, end))[1]

    def _next_merges(self, tokens: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the tokens at places ``left`` and ``right`` would be merged: the rank of the
        token that they give, then the place."""
        pairs = tokens[left] << 32 | tokens[right]
        found = np.searchsorted(self.merges, pairs)
        return np.where(self.merges[found] == pairs, self.merged[found] << 32 | left, _NEVER)

    def _merge_all(self, pieces: list[str]) -> list[bytes]:
        """Ids of short pieces, which are given one character a byte."""
        signs = f"{_BORDER}{_BORDER.join(pieces)}{_BORDER}".encode("utf-16-le")
        tokens = self.letters[np.frombuffer(signs, "<u2")]
        places = np.arange(len(tokens))
        before, after, alive = places - 1, places + 1, np.ones(len(tokens), bool)
        merges = np.append(self._next_merges(tokens, places[:-1], places[1:]), _NEVER)
        begins = np.flatnonzero(tokens == self.letters[-1])[:-1]
        while len(begins):
            # the pieces between two that are still open have no merges left
            first = np.minimum.reduceat(merges[begins[0] :], begins - begins[0])
            begins, first = begins[first < _NEVER], first[first < _NEVER]
            left = first & 0xFFFFFFFF
            right, last = after[left], before[left]
            following = after[right]
            tokens[left], alive[right], merges[right] = first >> 32, False, _NEVER
            after[left], before[following] = following, left
            merges[left], merges[last] = self._next_merges(tokens, left, following), self._next_merges(tokens, last, left)
        tokens = tokens[alive]
        packed, borders = tokens.astype("<u4").tobytes(), np.flatnonzero(tokens == self.letters[-1])
        return [packed[a + 4 : b] for a, b in pairwise((4 * borders).tolist())]

    def _ids(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of pieces, which are given one character a byte."""
        short = iter(self._merge_all([p for p in pieces if len(p) <= _SHORT]))
        for piece in pieces:
            if len(piece) <= _SHORT:
                yield next(short)
            else:
                chosen = self._covered(piece)
                yield struct.pack(f"<{len(chosen)}I", *chosen)

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of short texts as little-endian 32-bit integers, each match of the split
        pattern encoded separately."""
        pieces = [[t] if t[1:].isalpha() and (t[0] == " " or t[0].isalpha()) else self.split(t) for t in texts]
        ids, rest = {}, {}
        for piece in {p for own in pieces for p in own}:
            whole = piece.encode()
            token = self.ranks.get(whole)
            if token is None:
                rest[piece] = whole.decode("latin-1")
            else:
                ids[piece] = token.to_bytes(4, "little")
        if rest:
            ids.update(zip(rest, self._ids(list(rest.values())), strict=True))
        return [ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own]) for own in pieces]

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all([text])[0]


class KnownWords:
    """Ids of words, learned for a block of texts at a time. When the table is full, the half
    that was learned first stays, which holds most of the frequent words."""

    def __init__(self, pairs: BytePairs, most: int = 300_000) -> None:
        self.pairs, self.most = pairs, most
        self.known: dict[str, bytes] = {}

    def lists(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts one after the other, and where each text begins and ends."""
        if len(self.known) > self.most:
            self.known = dict(islice(self.known.items(), self.most // 2))
        parts = [words_of(t) for t in texts]
        heads = self.pairs.encode_all([own.pop(0) for own in parts])
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, self.pairs.encode_all([f" {w}" for w in new]), strict=True))
        ids = [b"".join([head, *map(self.known.__getitem__, own)]) for head, own in zip(heads, parts, strict=True)]
        return np.frombuffer(b"".join(ids), "<i4"), np.cumsum([0, *map(len, ids)]) // 4


@lru_cache(maxsize=2)
def _known_words(path: str) -> KnownWords:
    return KnownWords(BytePairs(read_ranks(path)))


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return pa.array(tokens, pa.binary())


def _joined(signs: pa.Array, ids: pa.Array | np.ndarray, ends: np.ndarray, between: str | bytes) -> pa.Array:
    """For each list of ids, what ``signs`` has for them, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), signs.take(pa.array(ids))), between)


def with_ids(docs: DataFrame, *, text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """Every row of ``docs`` with ``ids``, the token ids of its text.

    NULL and empty texts have no ids. Strings that look like special tokens are ordinary
    text. An input column named ``ids`` is replaced; the others are kept."""
    path = ranks_file or tokenizer_file(MULTILINGUAL)
    rows = boxed(docs).select("row", F.coalesce(field("row", text), F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], StructField("ids", ArrayType(IntegerType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(path)
        # a few rows at a time: the ids of a text take more room than the text
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            ids, ends = known.lists(batch.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["row", "ids"])

    return unboxed(rows.mapInArrow(work, schema), docs.columns, {"ids": F.col("ids")})


def decoded(ids: Column, ranks_file: str | None = None) -> Column:
    """The bytes that a list of token ids stands for (NULL for NULL)."""
    path = ranks_file or tokenizer_file(MULTILINGUAL)

    def texts(lists: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        joined = _joined(_token_bytes(path), lists.flatten(), np.concatenate([[0], np.cumsum(sizes)]), b"")
        return pc.if_else(lists.is_valid(), joined, pa.scalar(None, pa.binary()))

    @F.arrow_udf("binary")
    def join(lists: pa.Array) -> pa.Array:
        # a few rows at a time, since every token is a text of its own until they are joined
        parts = [texts(lists.slice(at, _ROWS)) for at in range(0, len(lists), _ROWS)]
        return pa.concat_arrays([pa.array([], pa.binary()), *parts])

    return join(ids)


def with_round_trip(docs: DataFrame, *, text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, the ``ids`` of its text as decimal numbers
    joined by commas, and ``decoded``, the bytes these ids stand for.

    NULL and empty texts have no ids. Texts may be of any length, repeated rows are encoded
    alike, and input columns named like an added one are replaced."""
    path = ranks_file or tokenizer_file(MULTILINGUAL)
    rows = boxed(docs).select("row", F.coalesce(field("row", text), F.lit("")).alias("text"))
    kinds = {"n_tokens": LongType(), "ids": StringType(), "decoded": BinaryType()}
    schema = StructType([rows.schema["row"], *[StructField(n, t) for n, t in kinds.items()]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, signs = _known_words(path), _token_bytes(path)
        numbers = pa.array(map(str, range(len(signs))), pa.string())
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            ids, ends = known.lists(batch.column(1).to_pylist())
            added = [pa.array(np.diff(ends)), _joined(numbers, ids, ends, ","), _joined(signs, ids, ends, b"")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *added], schema.names)

    return unboxed(rows.mapInArrow(work, schema), docs.columns, {n: F.col(n) for n in kinds})


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many tokens it has, and digests of its ids and of the text
    decoded from them."""
    encoded = with_round_trip(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
