"""Find credentials in texts through a trigram index.

Every batch of documents is one segment of a trigram index: for the trigrams
that some rule needs, it holds the rows whose text has them.  A Boolean trigram
query is derived from each rule's regular expression; intersecting and uniting
postings gives the rows on which the expression itself runs.  A rule whose
expression forces no trigram runs on every row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rarewatch.llm.spans import SPAN_TYPE
from rarewatch.llm.words import _LOWER, byte_chunks


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` marks a secret if its ``group`` has ``least`` characters;
    a shorter match is passed over and the search goes on behind it."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("host_token", r"(?:ghp|gho|ghu|ghs|ghr|glpat)[_-][A-Za-z0-9_-]+", least=24),
    SecretRule("chat_token", r"(?:xoxb|xoxp|xoxa|xoxr|xoxs)-[A-Za-z0-9-]+", least=20),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: A trigram query: a trigram, ("and", parts), ("or", parts), or None for "any text".
Query = int | tuple | None


def trigram(text: str) -> int:
    a, b, c = text.encode("latin-1")
    return a | b << 8 | c << 16


def _combine(kind: str, parts: Iterable[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    if kind == "or" and None in parts:
        return None
    parts = [p for p in parts if p is not None]
    return (kind, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def _required(parsed: Iterable) -> Query:
    parts: list[Query] = []
    literal = ""
    for op, arg in [*parsed, (None, None)]:
        if op is sre.LITERAL and arg < 128:
            literal += chr(arg).lower()
            continue
        parts += [trigram(literal[i : i + 3]) for i in range(len(literal) - 2)]
        literal = ""
        if op is sre.SUBPATTERN:
            parts.append(_required(arg[3]))
        elif op is sre.BRANCH:
            parts.append(_combine("or", [_required(branch) for branch in arg[1]]))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and arg[0] > 0:
            parts.append(_required(arg[2]))
    return _combine("and", parts)


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any text matching ``pattern`` has."""
    return _required(sre_parser.parse(pattern, re.ASCII))


def query_trigrams(query: Query) -> set[int]:
    if isinstance(query, tuple):
        return set().union(*map(query_trigrams, query[1]))
    return set() if query is None else {query}


def _matching_rows(query: Query, postings: dict[int, set[int]]) -> set[int]:
    if isinstance(query, tuple):
        rows = [_matching_rows(part, postings) for part in query[1]]
        return set.intersection(*rows) if query[0] == "and" else set.union(*rows)
    return postings.get(query, set())


class SecretScanner:
    """The rules with their trigram queries, applied to one batch at a time."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.wanted = np.zeros(1 << 24, dtype=bool)
        self.wanted[sorted(set().union(*(query_trigrams(q) for _, _, q in self.rules)))] = True

    def postings(self, texts: pa.Array) -> dict[int, set[int]]:
        """The rows that have each wanted trigram."""
        found: dict[int, set[int]] = {}
        for first_row, codes, offsets in byte_chunks(texts):
            if len(codes) < 3:
                continue
            low = _LOWER[codes].astype(np.int32)
            grams = low[:-2] | low[1:-1] << 8 | low[2:] << 16
            at = np.flatnonzero(self.wanted[grams])
            rows = np.searchsorted(offsets, at, side="right") - 1
            within = at + 3 <= offsets[rows + 1]
            for key in np.unique(grams[at[within]].astype(np.int64) << 32 | rows[within]).tolist():
                found.setdefault(key >> 32, set()).add(first_row + (key & 0xFFFFFFFF))
        return found

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        postings, plain = self.postings(texts), texts.to_pylist()
        spans: list[list[dict]] = [[] for _ in plain]
        for rule, regex, query in self.rules:
            rows = range(len(plain)) if query is None else sorted(_matching_rows(query, postings))
            for row in rows:
                for m in regex.finditer(plain[row] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[row].append({"kind": rule.kind, "start": m.start(), "end": m.end()})
        return spans


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """``(id_col, spans)`` for every row: where the rules find a secret.

    One row comes out for each row that goes in, repeated rows included.  A null
    or empty text has no spans; other columns are ignored, and an empty table
    gives an empty result.  Spans of one rule never overlap; those of different
    rules may.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scanner.scan(batch.column(1)), type=kind)], names=[id_col, "spans"]
            )

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, spans {SPAN_TYPE}")
