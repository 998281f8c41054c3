"""Each stage of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as stages
from tests.llm.texts import prose

# Extra columns have the names that the stages use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key int, _copy int, _id int, Copies int, kept string"


def fresh(seed: int, words: int = 60) -> str:
    return " ".join(f"{w}x{seed}y{k}" for k, w in enumerate(prose(seed, words)))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, s, len(t or ""), 7, 8, 9, 10, None) for i, t, s in rows], SCHEMA)


def ids(frame):
    assert all((r["row_key"], r["_copy"], r["_id"], r["Copies"]) == (7, 8, 9, 10) for r in frame.collect())
    return Counter(r["doc_id"] for r in frame.collect())


ODD = [(90, None, "a"), (91, "", None), (None, fresh(92), "a"), (93, fresh(93), None), (93, fresh(93), None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(k, int(k < 30), 0) for k in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_bad_documents_go(spark, folder):
    good = [(k, fresh(k), "a") for k in range(30)]
    bad = [(k, " ".join(["# $ | buy"] * 30), "a") for k in range(30, 60)]
    kept = ids(stages.keep_good_quality(spark, documents(spark, good + bad + ODD), folder))
    assert kept == Counter([*range(30), None, 93, 93])


def test_copied_lines_go(spark, folder):
    line = fresh(1, 20)
    rows = [(1, f"{line}\n{fresh(2)}", "a"), (2, f"{fresh(3)}\n{line}", "a"), (3, line, "a"), *ODD]
    found = stages.drop_copied_lines(spark, documents(spark, rows), folder)
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in found.collect()}
    assert texts[1][0] == rows[0][1] and texts[2] == (fresh(3), len(fresh(3)))
    assert ids(found) == Counter([1, 2, 90, 91, None, 93, 93])


def test_one_document_of_each_group_stays(spark, folder):
    words = fresh(5, 200).split()
    near = " ".join([*words[:100], "edited", *words[101:]])
    rows = [(4, near, "a"), (3, " ".join(words), "b"), (5, " ".join(words), "a"), (6, fresh(6), "a"), *ODD]
    assert ids(stages.keep_one_of_each_group(spark, documents(spark, rows), folder)) == Counter([3, 6, 90, 91, None, 93])


def test_sources_meet_their_shares(spark, folder):
    rows = [(k, fresh(k, 50), "abc"[k % 3]) for k in range(300)]
    mixed = stages.mix_to_targets(spark, documents(spark, rows), folder)
    taken = Counter(r["source"] for r in mixed.collect())
    assert [taken[s] for s in "abc"] == pytest.approx([187.5, 75, 37.5], abs=2)
    assert max(ids(mixed).values()) <= 3


def test_every_document_gets_token_ids(spark, folder):
    found = {r["doc_id"]: r for r in stages.to_token_ids(spark, documents(spark, ODD[:4]), folder).collect()}
    assert len(found) == 4 and found[91]["n_tokens"] == 0 and not found[90]["n_tokens"]
    assert found[93]["n_tokens"] * 4 == len(found[93]["token_ids"])


def test_empty_tables_stay_empty(spark, folder):
    for _, stage in stages.STAGES:
        assert stage(spark, documents(spark, ODD).limit(0), folder).isEmpty()
