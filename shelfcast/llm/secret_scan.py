"""Secret scans that read source code and configuration as assignments.

Three fixed patterns find what looks like a secret wherever it stands. Beyond them, a lexer splits the text into strings,
comments, tags and operators, and reads from them which name gets which literal:

* ``name = "x"``, ``name: x``, ``"name": "x"``, ``name := x``, ``name => x`` and ``table["name"] = "x"``
* ``set("name", "x")``, ``<name>x</name>`` and ``key="name" value="x"``, on one line or two
* literals in several pieces, as in ``"ab" + "cd"``

What stands inside a string is no code. A name assigned to another name passes its literal on, unless that happens in a
comment. A literal is reported when the names it reaches and its own look make it a likely secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

QUOTED = (r"""\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3}|"(?:\\.|[^"\\\n])*+"|'(?:\\.|[^'\\\n])*+'|`(?:\\.|[^`\\\n])*+`""")
TOKEN = re.compile(rf"""(?=["'`>\#/<:=\\-])(?:
    (?P<string>(?:(?<!\w)|(?<=\b[bfruBFRU]))(?:{QUOTED}))
    |(?P<element>>[^<>\n]++</[\w:.-]+>)
    |(?P<comment>(?<!\S)(?:\#|//|--(?=\s))|/\*|<!--)
    |(?P<operator>:=|=>|(?<![=!<>:~])=(?![=~])|:(?!//|:))
    |\\.)""", re.X)
COMMENT_END = {"/*": "*/", "<!--": "-->"}  # others end with the line
BARE = r"""[^\s"'`,;(){}\[\]<>#=:]++"""
# A value without quotes goes no further than its fourth inner "=" or ":", so that a long chain of them takes linear time.
VALUE = re.compile(rf"""[ \t]*+(?:(\(\s*+)?[bfruBFRU@$]{{0,2}}({QUOTED})|({BARE}(?:[=:]++{BARE}){{0,3}}+=*+)(?!\())""")
NEXT_PIECE = re.compile(rf"(?:[ \t]*+(?:\\\n\s*+)?|\s*+(?:[+&]|\.\.?)\s*+)({QUOTED})")
NEXT_PIECE_IN_BRACKETS = re.compile(rf"\s*+(?:(?:[+&]|\.\.?)\s*+)?({QUOTED})")
NEXT_ARGUMENT = re.compile(r"""\s*+,\s*+(?=[bfruBFRU@$]{0,2}["'`])""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# How much a part of the target's name says that the literal is a secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
             "token": 2, "apikey": 3, "auth": 2, "bearer": 2, "private": 1, "key": 1, "api": 1, "access": 1, "pass": 2,
             "pin": 1, "salt": 1, "signature": 1, "session": 1, "cookie": 1}
PLACEHOLDER = re.compile(r"(?i)^(none|null|true|false|undefined|changeme|example.*|your.*|x+|\*+|\.+|\$\{?.*|\{.*\}|%.*%?|<.*>)$")
ENOUGH = 4


def name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in NAME_PART.findall(name))


def literal_score(value: str) -> int:
    """From -9 for a placeholder to 3 for a long string of mixed characters without order."""
    if len(value) < 6 or PLACEHOLDER.match(value) or " " in value.strip():
        return -9
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return (n >= 12) + (entropy > 3) + (any(c.isdigit() for c in value) and any(c.isalpha() for c in value))


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of a string without its quotes."""
    quotes = 3 if end - start >= 6 and text[start:start + 3] in ('"""', "'''") else 1
    return start + quotes, end - quotes


def _value(text: str, at: int) -> tuple[str, int, int, bool] | None:
    """``(value, start, end, quoted)`` of the literal or name at this place; the pieces of a literal are joined."""
    found = VALUE.match(text, at)
    if not found:
        return None
    if found[3]:
        return found[3], *found.span(3), False
    more = NEXT_PIECE_IN_BRACKETS if found[1] else NEXT_PIECE
    start, end = _inside(text, *found.span(2))
    pieces, piece = [text[start:end]], more.match(text, found.end())
    while piece:
        a, end = _inside(text, *piece.span(1))
        pieces.append(text[a:end])
        piece = more.match(text, piece.end())
    return "".join(pieces), start, end, True


def _name_before(text: str, end: int) -> str:
    while end and text[end - 1] in " \t\"'`]":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_-.$"):
        start -= 1
    return text[start:end]


def assignments(text: str) -> Iterator[tuple[str, str, int, int, bool, bool]]:
    """``(name, value, start, end, quoted, in_comment)`` for each assignment, in order; the span is that of the value."""
    comment_end, entry = 0, ""
    for token in TOKEN.finditer(text):
        kind, start, end = token.lastgroup, *token.span()
        name, value = "", None
        if kind == "comment" and start >= comment_end:
            comment_end = text.find(COMMENT_END.get(token[0], "\n"), end)
            comment_end = len(text) if comment_end < 0 else comment_end
        elif kind == "operator":
            name = _name_before(text, start)
            value = _value(text, end) if name else None
        elif kind == "element":
            inner, name = token[0][1:-1].rsplit("</", 1)
            value = inner.strip(), end - len(name) - 3 - len(inner.lstrip()), start + 1 + len(inner.rstrip()), True
        elif kind == "string" and text[start - 1:start] == "(":
            argument = NEXT_ARGUMENT.match(text, end)
            name = text[slice(*_inside(text, start, end))]
            value = _value(text, argument.end()) if argument else None
        if value:
            if name.lower() == "value" and entry:  # the name stands in an entry of its own just before
                name = entry
            entry = value[0] if name.lower() in ("key", "name") else ""
            yield name, *value, start < comment_end


def scan(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all findings in order; kinds are places in ``KINDS``, offsets count code points."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    covered = sorted((start, end) for start, _, end in found)
    constants: dict[str, tuple[str, int, int, int]] = {}
    literals = set()
    for name, value, start, end, quoted, in_comment in assignments(text):
        score = name_score(name)
        if not quoted and value in constants:  # a constant under a new name: its literal is scored by both
            value, start, end, before = constants[value]
            score = max(score, before)
        if not in_comment:
            constants[name] = (value, start, end, score)
        if score and score + literal_score(value) >= ENOUGH:
            literals.add((start, end))
    reach = at = 0
    for start, end in sorted(literals):
        while at < len(covered) and covered[at][0] <= start:
            reach, at = max(reach, covered[at][1]), at + 1
        if end > reach:  # not inside what a pattern has found already
            found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """The documents with an array column ``into`` of structs ``kind, start, end``, by start and then kind.

    Whole texts are read, each by itself. A null or empty text has no findings.
    """
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(t)] for t in batch], dtype=object)

    return docs.withColumn(into, F.pandas_udf(batches, "array<struct<kind: string, start: long, end: long>>")("text"))
