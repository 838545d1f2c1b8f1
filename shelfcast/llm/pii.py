"""Personal data: replace detected entities by surrogates of the same type and format.

A surrogate is made by a keyed one-to-one mapping of all values of the same shape onto themselves. So one person,
address or number gets the same surrogate in every document (coreference), and two different ones never share one; no
table of replacements is kept and no documents need to meet. A value never maps to itself. Given names map to given
names of the same gender and script, letters to letters of the same kind and case, digits to digits; punctuation,
country codes, top-level domains and the validity of check digits stay.

``collisions`` checks the promise on the results of a corpus.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.given_names import GIVEN

# Characters that may stand for each other: vowels and consonants of each script, and digits.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøùúûüýÿ", "çñß", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
           "αειουηω", "βγδζθκλμνξπρστφχψ", "0123456789"]
CLASS = {c: letters for letters in LETTERS for c in letters}

TITLES = {"Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Señor", "Señora", "Madame", "Monsieur"}
# Capitalised words that follow a name without being part of it.
NOT_NAMES = set("""
    A After All Also An And As At Avenue But By CEO Church College Company Corporation Center Centre For Foundation From He Her
    High His Hospital However I If In Inc Institute Is It Its LLC Ltd Museum My No Not Of On Or Our Park PhD Road School She
    Since So Square Street That The Their Then There These They This Those To University Was We What When Where Which While Who
    Why With Yes You Your Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July
    August September October November December""".split())

_UPPER = f"[{''.join(c for c in map(chr, range(0x41, 0x530)) if c.isupper())}]"
_REST = r"[^\W\d_]*(?:[-'’](?!s\b)[^\W\d_]+)*"
NAME_WORD = re.compile(rf"{_UPPER}(?<!\w.){_REST}")
# Two or more capitalised words in a row. Only initials and titles may have a full stop between them and the next word.
NAME_RUN = re.compile(rf"""{_UPPER}(?<!\w.){_REST}
    (?:(?:[ ]|(?<=\b{_UPPER})\.[ ]?|(?:{"|".join(rf"(?<=\b{t})" for t in sorted(TITLES))})\.[ ])
       (?:(?:van|von|de|del|della|der|den|di|da|do|dos|du|la|le|el|al|bin|ibn|ter|zu)[ ]){{0,3}}{_UPPER}{_REST})+""", re.X)
PATTERN = re.compile(rf"""
    (?P<email>(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}}\b)
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))
  | (?P<phone>(?<![\w+])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]\d{{4}}(?!\w)
             |(?<![\w+])\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{2,5}}(?!\w))
  | (?P<iban>\b[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
  | (?P<ssn>\b\d{{3}}-\d{{2}}-\d{{4}}\b)
  | (?P<card>(?<!\w)\d(?:[ -]?\d){{12,18}}(?!\w))
  | (?P<code>\b(?=[a-f]*\d)[0-9a-f]{{32,}}\b)
""", re.X)


class Surrogates:
    """The keyed mapping. The same key gives the same surrogates in every run."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()
        self.of = functools.lru_cache(maxsize=100_000)(self._of)

    def _shuffle(self, x: int, size: int, label: str, back: bool = False) -> int:
        """A keyed permutation of 0..size-1, or its inverse: four Feistel rounds, repeated while out of range."""
        half = max(1, (size.bit_length() + 1) // 2)
        mask, width = (1 << half) - 1, half // 8 + 1
        while True:
            a, b = x >> half, x & mask
            for k in (3, 2, 1, 0) if back else range(4):
                if back:
                    a, b = b, a
                mixed = hashlib.blake2b(f"{label}/{size}/{k}/{b:x}".encode(), key=self.key, digest_size=min(64, width))
                a ^= int.from_bytes(mixed.digest(), "big") & mask
                if not back:
                    a, b = b, a
            x = a << half | b
            if x < size:
                return x

    def _next(self, x: int, size: int, label: str) -> int:
        """The value that follows x on one keyed cycle through all ``size`` values, so never x itself."""
        return self._shuffle((self._shuffle(x, size, label) + 1) % size, size, label, back=True)

    def _shape(self, text: str, label: str) -> str:
        """Replace the letters and digits of a text within their classes."""
        places = [(k, CLASS[c.lower()]) for k, c in enumerate(text) if c.lower() in CLASS]
        size = math.prod(len(letters) for _, letters in places)
        if size < 2:
            return text
        number = 0
        for k, letters in places:
            number = number * len(letters) + letters.index(text[k].lower())
        shape = "".join(str(LETTERS.index(letters)) for _, letters in places)
        number, out = self._next(number, size, f"{label}/{shape}"), list(text)
        for k, letters in reversed(places):
            number, at = divmod(number, len(letters))
            out[k] = letters[at].upper() if text[k].isupper() else letters[at]
        return "".join(out)

    def _of(self, kind: str, value: str) -> str:
        if kind == "given" and "-" in value:
            return "-".join(self.of(kind, part) for part in value.split("-"))
        if kind == "given":
            names = GIVEN[value]
            return names[self._next(names.index(value), len(names), f"given/{names[0]}")]
        if kind == "ip":
            parts = [int(x) for x in value.split(".")]
            number = self._next(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "email":
            stem, dot, top = value.rpartition(".")
            return self._shape(stem.lower(), kind) + dot + top.lower()
        if kind == "phone" and value.startswith("+"):
            country = re.match(r"\+\d{1,3}(?=[ .-])|\+\d", value)[0]
            return country + self._shape(value[len(country):], kind)
        if kind == "iban":
            return value[:2] + self._shape(value[2:], kind)
        if kind == "code":  # hexadecimal: sixteen digits for each place
            return f"{self._next(int(value, 16), 16 ** len(value), kind):0{len(value)}x}"
        if kind == "card":  # the last digit keeps the remainder of the check sum, so valid numbers stay valid
            out = self._shape(value[:-1], kind)
            return out + str((int(value[-1]) + _luhn(value[:-1]) - _luhn(out)) % 10)
        return self._shape(value, kind)


def _luhn(body: str) -> int:
    """The check sum of a number without its last digit."""
    digits = [int(c) for c in reversed(body) if c.isdigit()]
    return sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])


def _is_given(word: str) -> bool:
    """Whether a word is a known given name, or several joined by hyphens."""
    return word in GIVEN or "-" in word and all(part in GIVEN for part in word.split("-"))


def find_names(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each word of the full and titled names in a text: given name, initial or surname.

    A name starts with a title or a known given name. Given names and initials follow, then up to two surnames, or three
    after a title; more capitalised words than that are a headline, in which the first one alone is the surname.
    """
    spans = []
    for run in NAME_RUN.finditer(text):
        places = [m.span() for m in NAME_WORD.finditer(text, *run.span())]
        words, k = [text[a:b] for a, b in places], 0
        while k < len(words):
            titled = words[k] in TITLES
            if not titled and not _is_given(words[k]):
                k += 1
                continue
            while k < len(words) and words[k] in TITLES:
                k += 1
            first = k
            while k < len(words) and (_is_given(words[k]) or len(words[k]) == 1):
                k += 1
            family = k
            while k < len(words) and words[k] not in NOT_NAMES and words[k] not in TITLES:
                k += 1
            if k - family > 2 + titled:
                k = family + 1
            last = max((j for j in range(first, k) if len(words[j]) > 1), default=None)
            if last is None or k - first < 2 - titled:
                continue
            for j in range(first, k):
                given = _is_given(words[j]) and (j < last or j == first and not titled)
                spans.append((*places[j], "initial" if len(words[j]) == 1 else "given" if given else "surname"))
    return spans


def replace(text: str | None, surrogates: Surrogates) -> dict:
    """The text with surrogates, and its entities: kind, place in the original, surrogate and a keyed hash of the value.

    Given names and surnames that a full name or a title has introduced are replaced wherever else the text has them;
    initials within a name only.
    """
    if not text:
        return {"text": text, "entities": []}
    spans = [(*m.span(), m.lastgroup) for m in PATTERN.finditer(text)]
    names, known = find_names(text), {}
    for start, end, kind in names:
        if kind != "initial":
            known.setdefault(text[start:end], kind)
    if known:
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(known, key=len, reverse=True)))})\b")
        taken = {start for start, _, _ in names}
        names += [(*m.span(), known[m[0]]) for m in again.finditer(text) if m.start() not in taken]
    free, at = [], 0
    for start, end, kind in sorted(names):  # names within an address or another name are replaced with it
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if (at == len(spans) or spans[at][0] >= end) and (not free or free[-1][1] <= start):
            free.append((start, end, kind))
    spans += free
    out, done, entities = [], 0, []
    for start, end, kind in sorted(spans):
        new = surrogates.of(kind, text[start:end])
        value = text[start:end].lower() if kind == "email" else text[start:end]
        entities.append({"kind": kind, "start": start, "end": end, "surrogate": new, "value_hash": hashlib.blake2b(
            value.encode(), key=surrogates.key, digest_size=16).hexdigest()})
        out += [text[done:start], new]
        done = end
    return {"text": "".join([*out, text[done:]]), "entities": entities}


def pseudonymise(docs: DataFrame, key: str, into: str = "private") -> DataFrame:
    """The documents with a struct column ``into``: the ``text`` with surrogates and its ``entities``.

    ``key`` is secret: who has it can tell whether a known value stands behind a surrogate. A null text stays null and
    an empty one empty, without entities. Rows are read one by one, and repeated rows get equal results.
    """
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for batch in texts:
            yield pd.DataFrame([replace(t, surrogates) for t in batch], columns=["text", "entities"])

    kind = ("text string, entities array<struct<kind: string, start: long, end: long, surrogate: string, "
            "value_hash: string>>")
    return docs.withColumn(into, F.pandas_udf(batches, kind)("text"))


def collisions(private: DataFrame) -> DataFrame:
    """Surrogates in a column of ``entities`` that stand for more than one value, and values with more than one.

    Empty when distinctness and coreference hold. Entities are reduced to distinct pairs before they are compared.
    """
    pairs = private.select(F.explode("entities").alias("e")).select("e.kind", "e.surrogate", "e.value_hash").distinct()
    shared = pairs.groupBy("kind", F.col("surrogate").alias("what")).count()
    split = pairs.groupBy("kind", F.col("value_hash").alias("what")).count()
    return shared.unionByName(split).filter("count > 1")
