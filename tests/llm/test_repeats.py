"""Periodic runs and repeated passages against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rarewatch.llm.common_extension import CommonExtension
from rarewatch.llm.periodic_runs import collapse_runs, find_runs
from rarewatch.llm.repeated_passages import drop_repeated_passages
from rarewatch.llm.words import mix
from tests.llm.texts import prose, table


def plain_runs(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every run by scanning the text once for each period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def values(words: list[int]) -> np.ndarray:
    return mix(np.array(words, dtype=np.uint64) + np.uint64(7))


@pytest.mark.parametrize("seed", range(8))
def test_common_extension_equals_word_by_word(seed):
    draw = random.Random(seed)
    size = draw.randrange(2, 300)
    words = [draw.randrange(2) for _ in range(size)] if seed % 2 else [i % (seed + 2) for i in range(size)]
    pairs = [(a, b) for a in range(size) for b in (draw.randrange(size),) if a != b]

    def shared(a: int, b: int) -> int:
        return next((k for k in range(size) if max(a, b) + k == size or words[a + k] != words[b + k]))

    one, other = (np.array(p) for p in zip(*pairs, strict=True))
    assert CommonExtension(values(words)).lengths(one, other).tolist() == [shared(a, b) for a, b in pairs]


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (10, 4), (2, 2)])
def test_runs_equal_a_scan_of_every_period(shortest, repeats):
    draw = random.Random(shortest)
    for _ in range(60):
        texts = []
        for _ in range(draw.randrange(1, 5)):
            words = [draw.randrange(draw.choice([2, 50])) for _ in range(draw.randrange(200))]
            for _ in range(draw.randrange(3) if words else 0):
                start, period = draw.randrange(len(words)), draw.randrange(1, 30)
                for i in range(start + period, draw.randrange(start, len(words))):
                    words[i] = words[i - period]
            texts.append(words)
        bounds = np.cumsum([0, *map(len, texts)])
        found = find_runs(values(sum(texts, [])), bounds, shortest, repeats)
        expected = [(s + b, n, p) for t, b in zip(texts, bounds, strict=False) for s, n, p in plain_runs(t, shortest, repeats)]
        assert [tuple(run) for run in found.tolist()] == expected


def test_runs_are_collapsed_to_one_period(spark):
    say = "no more of this\t\n"
    rows = [(1, "well " + say * 9 + "then"), (1, say * 9), (None, "a " * 40), (4, None), (5, ""), (6, "\n \t"), (7, "a b " * 11), (8, "É " * 24)]
    found = collapse_runs(table(spark, rows)).collect()
    runs = {(r["doc_id"], r["text"]): [tuple(run) for run in r["runs"]] for r in found}
    assert runs == {
        (1, "well " + say + "then"): [(1, 36, 4)],
        (1, say): [(0, 36, 4)],
        (None, "a "): [(0, 40, 1)],
        (4, None): [],
        (5, ""): [],
        (6, "\n \t"): [],
        (7, "a b " * 11): [],
        (8, "É "): [(0, 24, 1)],
    }
    assert collapse_runs(table(spark, [])).isEmpty()


def expected_passages(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    def order(i: int | None) -> tuple[bool, int]:
        return i is None, i or 0

    split = [(i, t, (t or "").split()) for i, t in rows]
    first: dict[tuple, tuple] = {}
    for i, _, words in sorted(split, key=lambda row: order(row[0])):
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k : k + length]), order(i))
    out = []
    for i, text, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < order(i):
                gone.update(range(k, k + length))
        kept = None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((str(i), kept, len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [50, 7])
def test_passages_equal_a_count_of_all_windows(spark, length):
    draw = random.Random(length)
    passages = [prose(k, 40 + 9 * k) for k in range(8)]
    rows: list[tuple[int | None, str | None]] = []
    for k in range(120):
        words = prose(1000 + k, draw.randrange(60))
        for _ in range(draw.randrange(3)):
            part = draw.choice(passages)
            words += part[draw.randrange(20) :] + prose(2000 + k, draw.randrange(5))
        rows.append((200 - k, " ".join(words)))
    rows += [(None, rows[0][1]), (None, rows[0][1]), (3, rows[1][1]), (3, rows[1][1]), (3, None), (4, ""), (5, " \n"), (6, "x " * 300)]
    found = drop_repeated_passages(table(spark, rows), length).collect()
    got = [(str(r["doc_id"]), r["text"] if r["text"] is None else " ".join(r["text"].split()), r["n_words"], r["n_removed"]) for r in found]
    assert sorted(got, key=str) == expected_passages(rows, length)


def test_other_white_space_stays_and_empty_tables_work(spark):
    shared = " ".join(f"w{k}" for k in range(50))
    rows = [(1, shared), (2, f"before\n\n{shared}  \nafter\tit")]
    texts = {r["doc_id"]: r["text"] for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert texts == {1: shared, 2: "before\n\nafter\tit"}
    assert drop_repeated_passages(table(spark, [])).isEmpty()
