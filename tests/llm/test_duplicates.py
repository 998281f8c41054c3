"""Near-duplicate documents and repeated lines against all-pairs versions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.llm.components import component_roots
from rarewatch.llm.line_dedup import drop_repeated_lines
from rarewatch.llm.near_duplicates import near_duplicates
from rarewatch.llm.set_links import similar_pairs
from tests.llm.texts import components, lowered_words, prose, table


def edited(words: list[str], changes: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return words


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = [" ".join(edited(base, k % 9, k)) for k in range(330)]
    other = [" ".join(prose(k, 5 + k)) for k in range(2, 40)]
    odd = [None, "", " \n\t", "one two", "One TWO", "one two", base[0], "é É", " ".join(base)]
    texts = near + other + odd + [" ".join(base)] * 20
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("length", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, rows, length, percent):
    words = [lowered_words(t) for _, t in rows]
    sets = [frozenset(tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))) if w else frozenset() for w in words]
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, rows), length, percent).collect()}
    assert len(found) == len(rows)
    for (i, _), root, s in zip(rows, components(sets, percent), sets, strict=True):
        assert (found[i]["component_id"], found[i]["n_shingles"], found[i]["kept"]) == (root, len(s), root == i)


def test_odd_tables(spark):
    assert near_duplicates(table(spark, [])).isEmpty()
    assert drop_repeated_lines(table(spark, [])).isEmpty()
    twice = table(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x")])
    got = sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in near_duplicates(twice).collect())
    assert got == [("1", "1", True), ("1", "1", True), ("None", "1", False), ("None", "None", False)]


def test_lines_equal_all_pairs(spark):
    base = [prose(k, 6 + 3 * k) for k in range(12)]
    texts = []
    for k in range(60):
        lines = [" ".join(edited(base[(k + j) % 12], (k * j) % 4, 100 * k + j)) for j in range(3)]
        texts.append("\n".join([*lines, "", "  ", "the same line", f"own line {k}"]))
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "\n\n", "The  SAME line\n"])]
    lines = [(i, n, line) for i, t in rows for n, line in enumerate((t or "").split("\n"))]
    sets = [frozenset(lowered_words(line)) for _, _, line in lines]
    expected, links = {i: [] for i, _ in rows}, dict.fromkeys(range(len(rows)), 0)
    for k, (i, _, line) in enumerate(lines):
        if not any(similar(sets[k], earlier) for earlier in sets[:k]):
            expected[i].append(line)
        links[i] += sum(similar(sets[k], other) for other in set(sets) - {sets[k]})
    for r in drop_repeated_lines(table(spark, rows)).collect():
        assert r["text"] == (None if rows[r["doc_id"]][1] is None else "\n".join(expected[r["doc_id"]]))
        assert r["n_links"] == links[r["doc_id"]]


def test_lines_of_a_table_whose_columns_have_inner_names(spark):
    own = {c: F.lit("x") for c in ("_id", "_lines", "_links", "_text_key", "id", "line", "node", "__lines")}
    docs = table(spark, [(1, "one and the same line"), (2, "one and the same line\nand another")]).withColumns(own)
    found = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert {i: (r["text"], r["_lines"], r["n_removed"]) for i, r in found.items()} == {
        1: ("one and the same line", "x", 0),
        2: ("and another", "x", 1),
    }


def test_a_chain_of_similar_lines_removes_only_direct_matches(spark):
    words = [f"w{k}" for k in range(20)]
    between = ["x0", "x1", *words[2:]]
    last = ["x0", "x1", "x2", "x3", *words[4:]]
    found = drop_repeated_lines(table(spark, [(k, " ".join(w)) for k, w in enumerate([words, last, between])])).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_links"]) for r in found} == {0: (0, 1), 1: (0, 1), 2: (1, 2)}


def test_lines_of_many_blocks_are_each_compared_once(spark):
    base = [f"w{k}" for k in range(30)]
    rows = [(k, " ".join([*base, f"own{k}"])) for k in range(1200)]
    found = drop_repeated_lines(table(spark, rows)).collect()
    assert {(r["doc_id"] > 0, r["n_removed"], r["n_links"]) for r in found} == {(False, 0, 1199), (True, 1, 1199)}


def test_short_and_long_lines_are_linked(spark):
    words = [f"w{k}" for k in range(74)]
    found = drop_repeated_lines(table(spark, [(k, " ".join(words[:n])) for k, n in enumerate([60, 64, 65, 74])])).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_links"]) for r in found} == {k: (int(k > 0), 3) for k in range(4)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id a", "id - 1 b").unionByName(spark.range(300, 310).selectExpr("id a", "299L b"))
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    assert roots == {**dict.fromkeys(range(200), 0), **dict.fromkeys(range(299, 310), 299)}


def test_similar_pairs_counts_exactly():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, 50).astype(np.uint64)) for _ in range(30)]
    linked = similar_pairs(sets, 50)
    for a in range(30):
        for b in range(30):
            common = len(np.intersect1d(sets[a], sets[b]))
            assert linked[a, b] == (100 * common >= 50 * (len(sets[a]) + len(sets[b]) - common))


def test_few_shared_words_take_little_memory():
    shared = np.arange(10, dtype=np.uint64)
    sets = [np.append(shared, np.uint64(100 + k)) for k in range(400)]
    tracemalloc.start()
    linked = similar_pairs(sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert linked.all() and peak < 13_000_000
