"""Personal data in texts: fixed formats, and numbers that a trained tagger recognises.

E-mail and IP addresses, payment cards and international phone numbers are found by
pattern and check digits. Phone numbers in national notation and identity numbers have no
single format; a conditional random field over word shapes finds them from how the words
around them look. It is trained on a small table of labelled sentences when a job starts.

The tagger reads every text that holds a digit from its first word to its last. Nothing it
looks for is free of digits.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.rows import read_table
from comptoir.llm.tagger import Tagger, train

KINDS = ("email", "ip", "card", "phone", "national_phone", "identity")
_BASE = 4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = ".,;:!?()[]\"'"

# Sentences with labelled numbers, all made up: # is any digit, @ any capital letter. What
# stands in <...> is a national phone number, in {...} an identity number.
SENTENCES = """
call me at <###-####> after six
my number is <(0##) ### ####> at home
phone <0# ## ## ## ##> or write to us
Tel. <0### ######> weekdays only
you can reach her on <###-###-####> today
text <(###) ###-####> for details
fax <0##/#######> and mail
his mobile <07### ######> was off
contact the office <0## #### ####> before noon
<###-###-####> is the new number
<0# ## ## ## ##> ask for the manager
social security {###-##-####} on file
the patient {###-##-####} was admitted
passport {@@#######} issued in may
passport no. {@########} expires soon
tax id {##-#######} of the firm
insurance number {@@######@} please
identity card {########@} was lost
account {@@## #### #### #### ####} at the bank
transfer to {@@## #### #### #### #### ##} today
born in 19## in a small town
sold ### units in 20## for a profit
the price rose from ##.## to ##.## that day
version #.#.## came out on 20##-##-##
chapter ## covers pages ###-### in full
room ### on floor #
at ##:## the train left platform #
it took ## days and # hours
about ##,### people came to the show
order #### shipped on ##/##/20##
the file x#f#a#b#c#d#f#a# was removed
key=a#b#c#d#e#f#a#b#c# was set
server ##.###.##.### did not answer
card ################ was refused
write to anna.##@mail#.net for help
+# (###) ###-#### from abroad
the ratio was #:# and the score ##-##
section #.#.# of the act of 19##
""".strip().split("\n")
_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
_MARKED = re.compile(r"<[^>]*>|\{[^}]*\}|[^ ]+")


def labelled_sentences(copies: int = 12, seed: int = 7) -> list[tuple[list[str], list[str]]]:
    """Words and tags of the labelled sentences, each filled in ``copies`` times and set
    between invented words."""
    rng, result = random.Random(seed), []
    invented = lambda: "".join(rng.choice("aeiourstnlmdé") for _ in range(rng.randint(1, 9)))
    for line in SENTENCES * copies:
        words, tags = [], []
        for part in _MARKED.findall(line):
            tag = {"<": "phone", "{": "identity"}.get(part[0], "")
            for i, word in enumerate(part.strip("<>{}").split() if tag else [part]):
                words.append("".join(rng.choice("0123456789") if c == "#" else rng.choice(_LETTERS) if c == "@" and tag else c for c in word))
                tags.append(f"{'I' if i else 'B'}-{tag}" if tag else "O")
        # context words are often unknown in practice
        words = [w if t != "O" or _DIGIT.search(w) or rng.random() < 0.5 else invented() for w, t in zip(words, tags, strict=True)]
        before, after = ([invented() for _ in range(rng.randint(0, 3))] for _ in range(2))
        result.append(([*before, *words, *after], ["O"] * len(before) + tags + ["O"] * len(after)))
    return result


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at - (at - free - len(text[free:at].rstrip(_LOCAL))) if at > free else at
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of addresses, cards and international phone numbers."""
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0]) if 16 <= m.end() - m.start() <= 37 else ""
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return spans


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def personal_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """All spans of each text, sorted by kind and start. Spans that the tagger adds never
    overlap one of a fixed format."""
    found = [fixed_formats(text) for text in texts]
    numbered = [(i, list(_WORD.finditer(text))) for i, text in enumerate(texts) if _DIGIT.search(text)]
    tagged = tagger.decode([[w[0] for w in words] for _, words in numbered])
    base = [sorted(span[1:] for span in own) for own in found]
    for (i, words), tags in zip(numbered, tagged, strict=True):
        names = [tagger.tags[t] for t in tags]
        at = 0
        while at < len(names):
            end = at + 1
            if names[at] != "O":
                kind = names[at][2:]
                while end < len(names) and names[end] == f"I-{kind}":
                    end += 1
                whole = texts[i][words[at].start() : words[end - 1].end()]
                start = words[at].start() + len(whole) - len(whole.lstrip(_EDGE.replace("(", "")))
                stop = words[end - 1].end() - (len(whole) - len(whole.rstrip(_EDGE)))
                if 7 <= len(_digits(whole)) <= 30 and not any(a < stop and start < b for a, b in base[i]):
                    found[i].append((_BASE + (kind == "identity"), start, stop))
            at = end
    return [sorted(own) for own in found]


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    """The tagger for the labelled sentences of this module."""
    return train(labelled_sentences())


def personal_data(text: Column, tagger: Tagger | None = None) -> Column:
    """The personal data in a text: ``array<struct<kind, start, end>>`` sorted by kind
    (its place in ``KINDS``) and start, in characters, the end exclusive. NULL and empty
    texts have none."""
    model = tagger or default_tagger()

    @F.arrow_udf("array<struct<kind:int,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        spans = personal_spans([t or "" for t in texts.to_pylist()], model)
        flat = np.array([s for own in spans for s in own], np.int32).reshape(-1, 3).T
        ends = np.cumsum([0, *map(len, spans)])
        values = pa.StructArray.from_arrays([pa.array(c) for c in flat], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return find(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its personal data by kind and where it stands."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    base = span_list(F.filter("found", lambda s: s["kind"] < _BASE))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:_BASE])],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
