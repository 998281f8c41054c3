"""Score texts with a hashed maximum-entropy language model.

The softmax is factored by word class: features of the words before, hashed into
a fixed number of weights, give the chances of the next word's class, and within
the class a word has its smoothed share of the class's training words.  That share
is the maximum-entropy solution for one feature a word, so only class weights
need gradient steps.  Tasks take those on their own documents; the mean of their
weights starts the next round.

Word counts grow with the corpus and never meet in one place: each block of
documents asks for the counts of its distinct words and gets them by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.tables import stored
from rarewatch.llm.words import Words, mix, split_words

#: Word classes; the end of a text is class 0.
CLASSES = 32
#: Features are hashed into 2**FEATURE_BITS rows of weights.
FEATURE_BITS = 14
#: Bytes of text to a block of documents.
BLOCK_BYTES = 16_000_000
END = np.uint64(0x5851F42D4C957F2D)
_STEP_TOKENS = 1 << 14


@dataclass
class Tokens:
    """Tokens of consecutive texts: each text's words, then one end."""

    value: np.ndarray
    word_class: np.ndarray
    bounds: np.ndarray


def text_tokens(words: Words) -> Tokens:
    texts = len(words)
    bounds = words.bounds + np.arange(texts + 1)
    value = np.full(bounds[-1], END, dtype=np.uint64)
    word_class = np.zeros(bounds[-1], dtype=np.int64)
    place = np.arange(len(words.start)) + np.repeat(np.arange(texts), np.diff(words.bounds))
    value[place] = words.values()
    # Endings tell inflection and language, which neighbouring words share.
    last = words.codes[words.end - 1].astype(np.uint64)
    ahead = words.codes[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    word_class[place] = 1 + (mix(last << np.uint64(8) | ahead) % np.uint64(CLASSES - 1)).astype(np.int64)
    return Tokens(value, word_class, bounds)


def context_features(tokens: Tokens) -> np.ndarray:
    """Rows of weights for each token: the word before, the one before that alone,
    and the last two and three classes."""
    depth = np.arange(len(tokens.value)) - np.repeat(tokens.bounds[:-1], np.diff(tokens.bounds))

    def back(values: np.ndarray, steps: int) -> np.ndarray:
        moved = np.zeros(len(values), dtype=np.uint64)
        moved[steps:] = values[: max(0, len(values) - steps)]
        moved[depth < steps] = 0
        return moved

    classes = tokens.word_class.astype(np.uint64) + np.uint64(1)
    two = back(classes, 1) * np.uint64(64) + back(classes, 2)
    kinds = (back(tokens.value, 1), back(tokens.value, 2), two, two * np.uint64(64) + back(classes, 3))
    hashed = [mix(v * np.uint64(8) + np.uint64(i)) >> np.uint64(64 - FEATURE_BITS) for i, v in enumerate(kinds)]
    return np.stack(hashed).astype(np.int64)


def class_log_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's chance, one row for each token."""
    scores = weights[features[0]]
    for row in features[1:]:
        scores += weights[row]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def gradient_steps(weights: np.ndarray, squares: np.ndarray, tokens: Tokens, rate: float = 0.3) -> None:
    """Move ``weights`` down the log loss, with steps scaled by past gradients."""
    features = context_features(tokens)
    for first in range(0, len(tokens.value), _STEP_TOKENS):
        part = features[:, first : first + _STEP_TOKENS]
        pull = -np.exp(class_log_chances(weights, part))
        pull[np.arange(part.shape[1]), tokens.word_class[first : first + _STEP_TOKENS]] += 1
        cells = (part[:, :, None] * CLASSES + np.arange(CLASSES)).ravel()
        total = np.bincount(cells, np.tile(pull.ravel(), len(part)), weights.size).reshape(weights.shape)
        squares += total**2
        weights += (rate * total / np.sqrt(squares + 1e-6)).astype(weights.dtype)


def train_class_weights(docs: DataFrame, rounds: int = 2) -> np.ndarray:
    """Fit the class weights to every text of ``docs``, each in one of ``rounds``."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros((1 << FEATURE_BITS, CLASSES), dtype=np.float32)
    for turn in range(rounds):
        shared = context.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value.copy(), 0
            squares = np.zeros(own.shape)
            for batch in batches:
                for words in split_words(batch.column(0), lower=True):
                    tokens = text_tokens(words)
                    gradient_steps(own, squares, tokens)
                    seen += len(tokens.value)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.tobytes()])], names=["n", "w"])

        chosen = docs.where(F.pmod(F.hash("id", "text"), F.lit(rounds)) == turn).select("text")
        trained = chosen.mapInArrow(train, "n bigint, w binary").rdd.map(
            lambda row: (row.n, np.frombuffer(row.w, dtype=np.float32) * float(row.n))
        )
        seen, total = trained.treeAggregate((0, np.zeros(weights.size)), _add_weighted, _add_weighted)
        if seen:
            weights = (total / seen).astype(np.float32).reshape(weights.shape)
    return weights


def _add_weighted(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    return a[0] + b[0], a[1] + b[1]


def _block_words(block: pa.Table) -> pa.Table:
    """The distinct tokens of a block with their counts in training texts."""
    held_out = block.column("held_out").to_numpy()
    values, classes, counts = [], [], []
    for chunk in block.column("text").chunks:
        for words in split_words(chunk, lower=True):
            tokens = text_tokens(words)
            values.append(tokens.value)
            classes.append(tokens.word_class)
            counts.append(np.diff(tokens.bounds))
    value = np.concatenate(values)
    trains = np.repeat(~held_out, np.concatenate(counts))
    distinct, at, where = np.unique(value, return_index=True, return_inverse=True)
    return pa.table(
        {
            "block": pa.array(np.full(len(distinct), block.column("block")[0].as_py()), pa.int64()),
            "word": pa.array(distinct.view(np.int64)),
            "word_class": pa.array(np.concatenate(classes)[at].astype(np.int32)),
            "n": pa.array(np.bincount(where[trains], minlength=len(distinct)).astype(np.int64)),
        }
    )


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for
    every row, learning from the rows for which the SQL condition ``held_out`` on
    ``id`` is not true.

    Tokens are the words, lower-cased in A to Z, and one end.  ``base_score`` adds
    the base-10 logarithms of ``(c + 1) / (N + V + 1)``, with c a token's count
    among the N training tokens and V their distinct number; ``n_known`` counts
    tokens with c above 0.  ``score`` is the model's base-10 log probability of the
    whole text.  A null or empty text is its end alone.  Repeated rows count each
    time; without training rows both scores treat all tokens as unseen.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = source.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = source.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, math.ceil(size / BLOCK_BYTES))))
    )
    asked = blocks.groupBy("block").applyInArrow(_block_words, "block bigint, word bigint, word_class int, n bigint")
    asked = stored(asked, "block-words")
    counts = stored(
        asked.groupBy("word").agg(F.sum("n").alias("n"), F.first("word_class").alias("word_class")), "word-counts"
    )
    totals = np.zeros((CLASSES, 2))
    per_class = counts.where("n > 0").groupBy("word_class").agg(F.sum("n"), F.count(F.lit(1)))
    for word_class, n, distinct in per_class.collect():
        totals[word_class] = n, distinct
    weights = train_class_weights(source.where("not held_out"))
    shared = source.sparkSession.sparkContext.broadcast((totals, weights))
    id_type = source.schema["id"].dataType.simpleString()

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        totals, weights = shared.value
        all_tokens, all_words = totals.sum(axis=0)
        word = known.column("word").to_numpy()
        order = np.argsort(word)
        word, number = word[order], known.column("n").to_numpy()[order]
        class_size = np.log10(totals.sum(axis=1) + 1)
        columns: list[np.ndarray] = []
        for chunk in texts.column("text").chunks:
            for words in split_words(chunk, lower=True):
                tokens = text_tokens(words)
                n = number[np.searchsorted(word, tokens.value.view(np.int64))]
                rarity = np.log10(n + 1.0)
                chance = rarity - class_size[tokens.word_class]
                features = context_features(tokens)
                for a in range(0, len(n), _STEP_TOKENS):
                    part = class_log_chances(weights, features[:, a : a + _STEP_TOKENS])
                    own = part[np.arange(len(part)), tokens.word_class[a : a + _STEP_TOKENS]]
                    chance[a : a + _STEP_TOKENS] += own / math.log(10)
                starts = tokens.bounds[:-1]
                length = np.diff(tokens.bounds)
                base = np.add.reduceat(rarity, starts) - length * math.log10(all_tokens + all_words + 1)
                columns.append(np.stack([length, np.add.reduceat(n > 0, starts, dtype=np.int64), base, np.add.reduceat(chance, starts)]))
        length, seen, base, model = np.concatenate(columns, axis=1) if columns else np.zeros((4, 0))
        return pa.table(
            {
                "id": texts.column("id"),
                "held_out": texts.column("held_out"),
                "n_tokens": pa.array(length.astype(np.int64)),
                "n_known": pa.array(seen.astype(np.int64)),
                "train_tokens": pa.array(np.full(len(length), int(all_tokens))),
                "base_score": pa.array(base),
                "score": pa.array(model),
            }
        )

    answers = asked.select("block", "word").join(counts.select("word", "n"), "word")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score,
        f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)
