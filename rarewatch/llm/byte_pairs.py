"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut by the vocabulary's split pattern.  Within a piece the pair with
the lowest rank merges first, the leftmost of equals.  A segment tree over the
byte positions holds that pair at its root; a merge changes the pairs that start
at three positions, so it updates three paths of the tree.  Pieces of similar
length are encoded side by side, one row of the arrays for each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Split pattern of the rank files; white space is the Unicode property.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: The same classes written out for the characters below U+0250, where Python's
#: own expressions take a third of the time.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = (
    rf"""'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"""
)
#: Encoded pieces that a worker remembers.
CACHED_PIECES = 400_000
#: Characters of text whose pieces are encoded together.
ENCODE_CHARS = 1 << 20
_NONE = np.int64(2**62)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairs:
    """A vocabulary with its merge table."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = [
            (self.ids[token[:cut]] * len(tokens) + self.ids[token[cut:]], rank)
            for rank, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        ]
        self.pairs, self.ranks = np.array(sorted(merges), dtype=np.int64).reshape(-1, 2).T.copy()
        self.any_pieces = regex.compile(SPLIT_PATTERN).findall
        self.latin_pieces = re.compile(LATIN_PATTERN).findall
        self.latin = re.compile("[\x00-ɏ]*").fullmatch
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or ``_NONE``."""
        key = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        found: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ids.get(piece)) is not None:
                found[i] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 18) // width)
            for first in range(0, len(members), step):
                chunk = members[first : first + step]
                for i, ids in zip(chunk, self._merge([pieces[i] for i in chunk], width), strict=True):
                    found[i] = ids
        return found

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encode pieces of at most ``width`` bytes.  Node 1 of a row is the tree's
        root; leaf ``width + i`` holds the pair that starts at byte i, as its rank
        and place in one number, so the smallest is the leftmost of the lowest."""
        rows, stride = len(pieces), width + 2
        size = np.array([len(p) for p in pieces], dtype=np.int64)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(rows, width)
        place = np.arange(width, dtype=np.int64)
        token = np.zeros((rows, stride), dtype=np.int64)
        token[:, 1 : width + 1] = self.byte_ids[raw]
        alive = np.zeros((rows, stride), dtype=bool)
        alive[:, 1 : width + 1] = place < size[:, None]
        after = np.tile(np.arange(1, stride + 1, dtype=np.int64), (rows, 1))
        before = after - 2
        tree = np.full((rows, 2 * width), _NONE, dtype=np.int64)
        rank = self._rank(token[:, 1:width], token[:, 2 : width + 1])
        joined = (place[: width - 1] + 1 < size[:, None]) & (rank < _NONE)
        tree[:, width : 2 * width - 1][joined] = (rank * width + place[: width - 1])[joined]
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        flat_token, flat_alive, flat_after, flat_before, flat_tree = (
            x.reshape(-1) for x in (token, alive, after, before, tree)
        )
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            best = flat_tree[row * 2 * width + 1]
            base, left = row * stride, best % width + 1
            right = flat_after[base + left]
            far = flat_after[base + right]
            flat_token[base + left] = best // width
            flat_alive[base + right] = False
            flat_after[base + left] = far
            flat_before[base + far] = left
            near = flat_before[base + left]
            for start, end in ((right, None), (left, far), (near, left)):
                if end is None:
                    value = np.full(len(row), _NONE)
                else:
                    rank = self._rank(flat_token[base + start], flat_token[base + end])
                    exists = flat_alive[base + start] & flat_alive[base + end] & (rank < _NONE)
                    value = np.where(exists, rank * width + start - 1, _NONE)
                trunk = row * 2 * width
                node = start - 1 + width
                # The left border stands before byte 0 and owns no leaf.
                node = np.where(start > 0, node, width)
                value = np.where(start > 0, value, flat_tree[trunk + width])
                flat_tree[trunk + node] = value
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    twin = trunk + 2 * node
                    flat_tree[trunk + node] = np.minimum(flat_tree[twin], flat_tree[twin + 1])
            row = row[flat_tree[row * 2 * width + 1] < _NONE]
        ids = token[alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def split(self, text: str) -> list[str]:
        return (self.latin_pieces if self.latin(text) else self.any_pieces)(text)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The packed ids of each text."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self.split(text or ""))
            chars += len(text or "")
            if chars >= ENCODE_CHARS:
                yield from self._encode_split(waiting)
                waiting, chars = [], 0
        yield from self._encode_split(waiting)

    def _encode_split(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        new = list({piece for pieces in texts for piece in pieces if piece not in self.known})
        self.known.update(zip(new, self.encode_pieces([p.encode() for p in new]), strict=True))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return decode_ids(ids, self.tokens)


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, token_ids)`` for every row: the text's ids as packed
    little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty value).  Each input row gives one
    row, repeated rows included; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairs(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = pa.array(codec.encode(part.column(1).to_pylist()), type=pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "token_ids"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, token_ids binary")


def decode_texts(encoded: DataFrame, tokens: list[bytes], id_col: str = "doc_id") -> DataFrame:
    """``(id_col, token_ids, decoded)``: the UTF-8 bytes that packed ids stand for;
    null ids give an empty value."""
    id_type = encoded.schema[id_col].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = [decode_ids(ids or b"", table) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, type=pa.binary())], names=[id_col, "token_ids", "decoded"]
            )

    return encoded.select(id_col, "token_ids").mapInArrow(
        decode, f"`{id_col}` {id_type}, token_ids binary, decoded binary"
    )
