"""SentencePiece round trips and the alignment of two vocabularies, against the libraries
and a plain version. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from comptoir.llm import byte_pairs, sentence_pieces, token_alignment, token_words

ROWS = [(1, "Hello there, you're 12 km away", "a"), (1, "Hello there, you're 12 km away", "a"), (2, None, None), (3, "", "b"), (None, "été \n\n  x" * 3000, "c")]
ROWS += [(4, "▁a ▁ b", "c"), (5, " ", None), (6, "a" * 5000, "d"), (7, "<|endoftext|> <s>x</s> ", "e"), (8, "中文 and\x00 ﬁ ½", "f")]


def strings(count, signs="aabcde   \n\t'sté中文🙂  \x1c\x85 1２½.,!-▁_ThinIng\r\x00"):
    rng = random.Random(7)
    return ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(count)]


def table(spark, *more):
    return spark.createDataFrame(ROWS + [(100 + i, t, "r") for i, t in enumerate(strings(300))], "doc_id long, text string, ids string")


def test_pieces_are_the_library_s(spark, tmp_path):
    model = SentencePieceProcessor(model_file=token_words.tokenizer_file(sentence_pieces.PIECES))
    docs = table(spark)
    encoded = sentence_pieces.with_pieces(docs)
    assert sorted(encoded.columns) == ["decoded", "doc_id", "ids", "text"] and encoded.count() == docs.count()
    for row in encoded.collect():
        ids = model.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == model.decode(ids)
    assert sentence_pieces.with_pieces(docs.limit(0)).count() == 0

    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256) for r in sentence_pieces.piece_round_trip(spark, str(tmp_path)).collect()}
    for doc_id, text, _ in ROWS:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert (doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()) in digests


def test_a_full_table_keeps_its_first_half():
    known = sentence_pieces.WordPieces(token_words.tokenizer_file(sentence_pieces.PIECES), most=10)
    known.learn([f"w{i}" for i in range(12)])
    first = list(known.ids)[:5]
    known.learn(["new"])
    assert list(known.ids) == [*first, "new"] == list(known.texts)


def test_multilingual_ids_and_their_bytes(spark, tmp_path):
    path = token_words.tokenizer_file(byte_pairs.MULTILINGUAL)
    library = token_words.rank_encoding(path)
    docs = table(spark)
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, byte_pairs.token_round_trip(spark, str(tmp_path)).collect()), key=key) == sorted(expected, key=key)


def plain_alignment(text, a, b):
    """Token counts, groups as text and linked ids, by comparing all pairs of tokens."""
    whole = f" {text}".encode()
    a_ends, b_ends = np.cumsum([len(t) for _, t in a]).tolist(), np.cumsum([len(t) for _, t in b]).tolist()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return 0, 0, 0, "", Counter()
    groups, last = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        sides = [",".join(str(i) for (i, _), e in zip(side, ends, strict=True) if last < e <= end) for side, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(sides))
        last = end
    links = Counter()
    for (i, x), e in zip(a, a_ends, strict=True):
        for (j, y), f in zip(b, b_ends, strict=True):
            links[i, j] += max(e - len(x), f - len(y)) < min(e, f)
    return len(a), len(b), len(groups), ";".join(groups), +links


def test_alignment_matches_all_pairs(spark, tmp_path):
    english = Tokenizer.from_file(token_words.tokenizer_file("byte_bpe_50k.json"))
    english.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=token_words.tokenizer_file(sentence_pieces.PIECES))
    letters = {i: t for t, i in token_words.read_ranks(token_words.tokenizer_file(token_alignment.BYTE_PAIRS)).items()}
    name = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rows = [(i, t) for i, t, _ in ROWS if i not in (None, 6)] + [(100 + i, t) for i, t in enumerate(strings(200))]
    rows += [(500 + i, t) for i, t in enumerate(strings(200, "aabcde th in  ing.,é"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = []
    for doc_id, text in rows:
        a = [(i, letters[i]) for i in english.encode(f" {text}", add_special_tokens=False).ids] if text else []
        plain.append((doc_id, *plain_alignment(text, a, [(i, name(i)) for i in model.encode(text or "")])))
    count = Counter(pair for *_, links in plain for pair in links)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = []
    for doc_id, n_a, n_b, n_groups, groups, links in plain:
        best = sum(n for (a, b), n in links.items() if count[a, b] == most[a])
        total = sum(n * count[pair] for pair, n in links.items())
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected.append((doc_id, n_a, n_b, n_groups, links.total(), best, total, digest))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, token_alignment.aligned_documents(spark, str(tmp_path)).collect())) == sorted(expected)


def test_rare_links_count_like_frequent_ones(spark, monkeypatch):
    docs = table(spark)
    aligned = token_alignment.align_tokens(docs).withColumn("n_best", F.lit("own"))
    usual = token_alignment.count_links(aligned).drop("groups")
    monkeypatch.setattr(token_alignment, "_FREQUENT", 50)  # most pairs are then joined by shuffling
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(usual) == rows(token_alignment.count_links(aligned).drop("groups"))
    assert usual.filter("doc_id = 1 AND n_links > 0").count() == 2
    assert token_alignment.count_links(token_alignment.align_tokens(docs.limit(0))).count() == 0


def test_galloping_search():
    rng = np.random.default_rng(3)
    for _ in range(200):
        others = np.unique(rng.integers(1, 500, rng.integers(1, 200)))
        ends = np.unique(np.append(rng.integers(1, others[-1] + 1, rng.integers(1, 50)), others[-1]))
        found = token_alignment.ranks_of(ends, others, np.zeros(len(ends), np.int64))
        assert found.tolist() == np.searchsorted(others, ends).tolist()
