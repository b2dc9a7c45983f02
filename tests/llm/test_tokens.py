"""Encoding, packing and sharding: same ids as the tokenizer libraries, exact sizes."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from comptoir.llm import byte_pairs, packing, sharding, token_words

# invented rows with NULLs, empty and long texts, repeats and columns named like results
ROWS = [(1, "Hello there, you're 12 km away", "a"), (1, "Hello there, you're 12 km away", "a"), (2, None, None), (3, "", "b"), (None, "été \n\n  x" * 3000, "c")]
SCHEMA = "doc_id long, text string, ids string"


def strings(count=3000):
    rng, signs = random.Random(5), "aabcde  \n\t'sté中文🙂  \x1c\x85 1２½.,!-_ThinIng\r"
    return ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(count)] + ["a" * 3000, "<|endoftext|> x", "   "]


def test_byte_pairs_give_the_library_s_ids():
    path = token_words.tokenizer_file(byte_pairs.MULTILINGUAL)
    own, library = byte_pairs.BytePairs(token_words.read_ranks(path)), token_words.rank_encoder(path)
    words = token_words.WordIds(own.encode, most=100)
    for text in strings():
        assert own.encode(text) == library(text) == words.of(text)


def test_short_pieces_are_merged_together(monkeypatch):
    path, rng = token_words.tokenizer_file(byte_pairs.MULTILINGUAL), random.Random(3)
    own, library = byte_pairs.BytePairs(token_words.read_ranks(path)), token_words.rank_encoder(path)
    words = [f" {''.join(rng.choices('aeinrstéß中', k=rng.randint(1, 20)))}" for _ in range(2000)]  # invented
    monkeypatch.setattr(own, "_covered", None)  # searches one piece at a time
    assert own.encode_all(words) == [library(w) for w in words]


def test_english_ranks_match_the_tokenizer_file():
    reference = Tokenizer.from_file(token_words.tokenizer_file("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    words = token_words.WordIds(token_words.rank_encoder(token_words.tokenizer_file(packing.ENGLISH)))
    for text in strings(800):
        assert np.frombuffer(words.of(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_round_trip(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    back = byte_pairs.with_ids(docs).select("text", byte_pairs.decoded(byte_pairs.F.col("ids")).alias("back"))
    assert all(bytes(r.back).decode() == (r.text or "") for r in back.collect())
    assert byte_pairs.with_ids(docs.limit(0)).count() == 0


def test_plan_uses_every_piece_once():
    counts = np.bincount(np.random.default_rng(1).integers(1, 101, 5000), minlength=101)
    plan, used = packing.plan_sequences(counts, 100), np.zeros(101, int)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] += times
    assert (used == counts).all()
    assert sum(times for _, times in plan) <= 1.01 * (counts * np.arange(101)).sum() / 100 + 1


def test_packed_pieces(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = packing.pack(packing.token_pieces(docs, capacity=64), capacity=64).collect()
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id] and len(row.ids) == 4 * row.length
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64
    assert sorted(r.length for r in rows if r.doc_id in (2, 3)) == [1, 1]
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_exchange_matrix_keeps_both_margins():
    matrix = sharding.exchange_matrix([5, 0, 17, 8], [10, 10, 10], seed=4)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 8] and matrix.sum(axis=0).tolist() == [10, 10, 10]


def test_shards_have_exact_sizes_without_gaps(spark):
    docs = spark.createDataFrame(ROWS * 20 + [(i, str(i), "s") for i in range(31)], "doc_id long, text string, shard string")
    slots = defaultdict(list)
    for row in sharding.shuffle_into_shards(docs, 5).collect():
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [26, 26, 26, 26, 27]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.shuffle_into_shards(docs.limit(0), 5).count() == 0
