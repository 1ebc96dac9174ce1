"""Secrets in texts: fixed patterns plus literals assigned to sensitive names.

Three plain patterns find passwords and keys in assignments, cloud access key ids and
long hexadecimal strings.  A small lexer then reads every ``name = value``, ``name: value``,
``name := value``, ``name => value``, ``name: type = value`` and ``table["name"] = value`` in
source code and configuration, follows values through constants
(``base = "..."``, ``db_password = base``) and string sums, and scores each literal by how
sensitive the name is that it ends up in and by how random the literal looks.  Its finds
have the kind ``named`` and cover the literal where it is written.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.tables import read_table

KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

# How strongly a part of a name points to a secret.
NAME_WEIGHTS = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 1.0,
                "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7, "bearer": 0.9, "private": 0.6,
                "signing": 0.6, "access": 0.5, "api": 0.5, "key": 0.5, "salt": 0.6}
LEAST_SCORE = 0.6
LEAST_LENGTH = 6
# Texts that are cleaned and handed back at a time.
PART_TEXTS = 256

_NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Literals are at most so long; without a limit, a line of delimiters would be read again from each of them.
_TERM = re.compile(r"""[ \t]*+(?:"((?:[^"\\\n]|\\.){0,8192}+)"|'((?:[^'\\\n]|\\.){0,8192}+)'|([A-Za-z0-9+/_.=-]{1,2048}+)(?![A-Za-z0-9+/_.=-]))""")
_PLUS = re.compile(r"[ \t]*\+")
_DELIMITER = re.compile(r"::|:=|=>|[:=]")
# What stands between a declared name's colon and its value: types such as str | None, &'static str or Map<String, String>.
_INNER = r"[^\[\]<>\n]{0,80}"
_TYPE = rf"[ \t]*+&?+(?:'\w{{1,40}}[ \t]+)?[\w.:]{{0,80}}+(?:[\[<]{_INNER}(?:[\[<]{_INNER}[\]>]{_INNER}){{0,4}}[\]>])?[?!]?+[ \t]*+"
_TYPED = re.compile(rf"{_TYPE}(?:\|{_TYPE}){{0,4}}=(?![=>])(?=[ \t]*([\"']?))")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Matches of the three plain patterns, in text order; positions count characters."""
    spans: list[Span] = []
    folded = text.lower()
    if any(hint in folded for hint in _ASSIGN_HINTS):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _name_before(text: str, at: int, floor: int) -> str:
    """The name that ends just left of a delimiter, quotes and blanks skipped ('' if none).

    Of a quoted subscript it is the name in the quotes.
    """
    while at > floor and text[at - 1] in " \t":
        at -= 1
    if at > floor + 1 and text[at - 1] == "]" and text[at - 2] in "\"'":
        at -= 1
    if at > floor and text[at - 1] in "\"'":
        at -= 1
    end = at
    while at > floor and text[at - 1] in _NAME_CHARS:
        at -= 1
    return text[at:end]


def _name_weight(name: str) -> float:
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return min(1.0, sum(NAME_WEIGHTS.get(p, 0.0) for p in set(parts)))


def _randomness(value: str) -> float:
    """0 for plain words, towards 1 for strings of mixed characters."""
    if len(value) < LEAST_LENGTH or any(c.isspace() for c in value):
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    kinds = any(c.isdigit() for c in value) + any(c.isupper() for c in value) + any(c.islower() for c in value) \
        + any(not c.isalnum() for c in value)
    return min(1.0, bits / 3.0) * (1.0 if kinds >= 2 else 0.5)


def named_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through earlier constants."""
    constants: dict[str, tuple[str, list[tuple[int, int]]]] = {}
    found: set[tuple[int, int]] = set()
    floor = 0
    declared, value_at = "", -1  # the last name with a type, and where its value begins
    for delimiter in _DELIMITER.finditer(text):
        at = delimiter.end()
        if delimiter.start() < floor or delimiter[0] == "::":
            continue
        names = {_name_before(text, delimiter.start(), floor), declared if at == value_at else ""} - {""}
        floor = at
        if not names:
            continue
        typed = _TYPED.match(text, at) if delimiter[0] == ":" else None
        if typed:
            declared, value_at = *names, typed.end()
            if typed[1]:  # a quoted value follows, so the word after the colon is surely a type
                continue
        value, parts = "", []
        while term := _TERM.match(text, at):
            group = term.lastindex
            piece, where = term[group], [term.span(group)]
            if group == 3 and piece in constants and not typed:
                piece, where = constants[piece]
            value, parts = value + piece, parts + where
            at = term.end()
            if group != 3:
                floor = at
            if not (plus := _PLUS.match(text, at)):
                break
            at = plus.end()
        if not parts:
            continue
        if len(parts) <= 16:  # longer sums are data, not constants
            constants.update(dict.fromkeys(names, (value, parts)))
        weight = max(map(_name_weight, names))
        if weight >= LEAST_SCORE and weight * _randomness(value) >= LEAST_SCORE:
            found.update(parts)
    return [("named", a, b) for a, b in found if b > a]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redacted(text: str | None) -> str | None:
    """The text with every found secret replaced by ``[secret]``; null stays null."""
    if text is None:
        return None
    out, at = [], 0
    for _, start, end in sorted(base_spans(text) + named_spans(text), key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_column(text: Column) -> Column:
    """Column function for ``redacted``, run on Arrow batches."""
    @F.arrow_udf("string")
    def clean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for at in range(0, len(column), PART_TEXTS):
                yield pa.array([redacted(t) for t in column.slice(at, PART_TEXTS).to_pylist()], pa.string())

    return clean(text)


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id, counts per kind, a digest of the plain matches, all spans.

    A null text counts as empty and has no spans.  Repeated rows and null ids stay as they
    are; other columns are ignored.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            base = base_spans(text)
            counts = Counter(s[0] for s in base)
            out.append((counts["assign"], counts["access"], counts["hex"], hashlib.sha256(joined(base).encode()).hexdigest(),
                        joined(in_order(base + named_spans(text)))))
        return pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return df.select(id_col, find(F.coalesce(F.col(text_col), F.lit(""))).alias("found")).select(id_col, "found.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_table(spark, sf_dir, "documents"))
