"""SentencePiece encoding and decoding that segments each distinct word once.

SentencePiece writes spaces as a marker and puts one before the text. In most vocabularies
no piece goes on past a marker that follows another character, so a marked word (a run of
markers and what follows up to the next one) is always segmented by itself. A block of
texts is cut into marked words, the distinct ones among them are segmented and decoded in
one call each, and the results are joined back by position. Where pieces do cross markers,
or the model rewrites characters before it segments them, whole texts take the place of the
words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from comptoir.llm.rows import boxed, field, read_table, unboxed
from comptoir.llm.token_words import tokenizer_file

PIECES = "piece_bpe_32k.model"
MARK = "▁"

_WORD = re.compile(f"{MARK}([{MARK}]*[^{MARK}]*)")
_CROSSING = re.compile(f"[^{MARK}]{MARK}")
_PROBE = " ﬁ  ½　x "  # signs that a normalising model would rewrite
_ROWS = 500
_MOST = 200_000


class WordPieces:
    """Ids and decoded texts of marked words, as a table from the word without its first
    marker. When it is full, the half that was learned first stays, which holds most of the
    frequent words."""

    def __init__(self, path: str, most: int = _MOST) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.apart = not any(map(_CROSSING.search, names)) and self.model.decode(self.model.encode(_PROBE)) == _PROBE
        self.most = most
        self.ids: dict[str, list[int]] = {}
        self.texts: dict[str, str] = {}

    def words(self, text: str) -> list[str]:
        """The marked words of a text, each without its first marker."""
        if not text:
            return []
        if not self.apart:
            return [text]
        if "  " not in text and MARK not in text and text[0] != " ":
            return text.split(" ")  # every space begins a word
        return _WORD.findall(MARK + text.replace(" ", MARK))

    def learn(self, words: Iterable[str]) -> None:
        """Put the words that are not in the table there."""
        if len(self.ids) >= self.most:
            self.ids, self.texts = (dict(islice(t.items(), self.most // 2)) for t in (self.ids, self.texts))
        new = [w for w in set(words) if w not in self.ids]
        if "" in new:  # a marker with nothing behind it: the model takes no empty text
            new.remove("")
            self.ids[""], self.texts[""] = [self.model.piece_to_id(MARK)], ""
        if new:
            found = self.model.encode(new, num_threads=1)
            self.ids.update(zip(new, found, strict=True))
            self.texts.update(zip(new, self.model.decode(found, num_threads=1), strict=True))


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """The table of a model file, shared by the tasks of a worker process."""
    return WordPieces(path)


def with_pieces(
    docs: DataFrame, *, text: str = "text", model_file: str | None = None, begin: bool = True, end: bool = True
) -> DataFrame:
    """Every row of ``docs`` with ``ids``, the ids of its text as little-endian 32-bit
    integers, and ``decoded``, the text the model decodes from them.

    ``begin`` and ``end`` add the model's ids for the begin and the end of a text; NULL and
    empty texts have no others. The decoded text is the input, with the marker character
    turned into a space. Texts may be of any length, repeated rows are encoded alike, and
    input columns named like an added one are replaced."""
    path = model_file or tokenizer_file(PIECES)
    rows = boxed(docs).select("row", F.coalesce(field("row", text), F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], StructField("ids", BinaryType()), StructField("decoded", StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_pieces(path)
        first, last = [known.model.bos_id()] * begin, [known.model.eos_id()] * end
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            texts = [known.words(t.as_py()) for t in batch.column(1)]
            known.learn({w for words in texts for w in words})
            ids = [np.fromiter(chain(first, *map(known.ids.__getitem__, words), last), "<u4").tobytes() for words in texts]
            back = [" ".join(map(known.texts.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(back, pa.string())], schema.names)

    return unboxed(rows.mapInArrow(work, schema), docs.columns, {"ids": F.col("ids"), "decoded": F.col("decoded")})


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many ids it has with those for begin and end, and digests
    of the ids and of the text decoded from them."""
    encoded = with_pieces(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
