"""Main text of made-up pages, minimum cuts, and nearest vectors."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from rarewatch.llm.html_blocks import page_blocks
from rarewatch.llm.main_text import article_text, cheapest_labels, extract_main_text
from rarewatch.llm.prefix_forest import ForestSettings, nearest_vectors

PAGES = {
    None: "",
    "": "",
    "<!-- open": "",
    "plain &amp; simple": "plain & simple",
    "<p>One<p>Two <b>bold\n text</b><br>more</p>": "One\nTwo bold text more",
    "<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Some text.<div class='ad'>Buy!</div></article>": "Title\nSome text.",
    "<article><p>Long enough text.</p></article><section id=comments><p>Nice post, thank you all.</p></section>": "Long enough text.",
    "<header><h1>Site</h1></header><main><p>Body.</p><script>var a='<p>no</p>'</script><form>Name</form></main>": "Body.",
    "<div class='cookie-notice'>We use cookies.</div><p>" + "word " * 3000: " ".join(["word"] * 3000),
}


def test_main_text(spark):
    rows = [(i, f"u{i}", page, "clash") for i, page in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == dict(enumerate(PAGES.values()))
    assert extract_main_text(pages.limit(0)).isEmpty()


STORY = [f"Paragraph {k} tells the reader of the page something new about the harbour." for k in range(4)]
BODY = "".join(f"<p>{p}</p>" for p in STORY)


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=aspnetForm><nav><a href=/>Home</a></nav><div>{BODY}</div><footer>Imprint</footer></form>",
        "".join(f"<div class='elementor-widget'><p>{p}</p></div>" for p in STORY) + "<div class=related>More to read</div>",
        f"<div class=search><article>{BODY}</article></div><section id=comments><p>{'I liked this. ' * 60}</p></section>",
        f"<div class='has-sidebar'><main>{BODY}</main></div><div class=cookie-notice>{'We value you. ' * 60}</div>",
    ],
)
def test_an_article_inside_furniture_is_kept(page):
    assert article_text(page) == "\n".join(STORY)


@pytest.mark.parametrize(
    "attributes",
    ["title='The hidden cost of ports'", 'data-state="not hidden"', "class='un-hidden'", "data-hidden=1", "aria-label='display: none'", "aria-hidden=false"],
)
def test_only_hidden_elements_are_hidden(attributes):
    assert article_text(f"<article {attributes}>{BODY}</article>") == "\n".join(STORY)


@pytest.mark.parametrize("attributes", ["hidden", "class=x hidden", "HIDDEN=''", "aria-hidden='true'", "style='display:none'"])
def test_hidden_elements_are_left_out(attributes):
    assert article_text(f"<article>{BODY}<div {attributes}><p>Not for readers, however long it is.</p></div></article>") == "\n".join(STORY)


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    page_blocks("<p>text</p>" + "<a href=x " * 100_000)
    assert time.perf_counter() - start < 2


def test_broken_markup_takes_linear_time():
    assert article_text("<div>" * 20_000 + "</p>" * 20_000 + "x") == "x"
    assert article_text("<a b='" * 5_000) is not None


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(2)
    for _ in range(60):
        n = draw.randrange(1, 9)
        evidence = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(labels, evidence=evidence, edges=edges):
            own = sum(max(e, 0) if not label else max(-e, 0) for e, label in zip(evidence, labels, strict=True))
            return own + sum(c for a, b, c in edges if labels[a] != labels[b])

        least = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(cheapest_labels(evidence, edges)) == pytest.approx(least)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((20, 16))
    points = np.concatenate([centres[draw.integers(0, 20, 3000)] + 0.4 * draw.standard_normal((3000, 16)), np.tile(centres[0], (40, 1))])
    rows = [(i, [float(x) for x in p], 0) for i, p in enumerate(points)]
    odd = [(9000, None, 0), (9100, [0.0] * 16, 0), (9200, [float("nan")] * 16, 0), (9300, [None] * 16, 0), (None, rows[1][1], 0)]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id bigint, embedding array<double>, score int")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, "id % 100 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert sorted(found) == list(range(0, len(points), 100))
    hits = 0
    for query, answers in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(len(points)), distance)) if i != query][:10]
        assert answers == sorted(answers) and len(answers) == 10
        assert all(score == pytest.approx(distance[i]) for score, i in answers)
        hits += len(set(order) & {i for _, i in answers})
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(table.limit(0), "true").isEmpty()
    assert nearest_vectors(table.where("vec_id < 3"), "true").count() == 6


def test_copies_do_not_crowd_out_neighbours(spark):
    others = np.random.default_rng(6).standard_normal((4000, 64))
    # The queries lie on the side of the copies.
    others = others[np.argsort(-others.sum(axis=1))]
    points = np.concatenate([others, np.full((2000, 64), 0.5)])
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    hits = 0
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(table, "id < 100").collect()}
    for query in range(100):
        order = np.lexsort((np.arange(len(points)), np.sqrt(((points - points[query]) ** 2).sum(axis=1))))
        hits += len({(query, int(i)) for i in order[order != query][:10]} & found)
    assert hits >= 0.85 * 1000


@pytest.mark.parametrize("rows", [500, 2000])
def test_small_tables_are_searched_in_full(spark, rows):
    # Directions without structure are the hardest case.
    points = np.random.default_rng(rows).standard_normal((rows, 64))
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    settings = ForestSettings(query_block=7)
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(table, "id % 100 = 0", settings=settings).collect()}
    assert len(found) == rows // 10
    for query in range(0, rows, 100):
        order = np.argsort(((points - points[query]) ** 2).sum(axis=1), kind="stable")
        assert [found[query, rank] for rank in range(1, 11)] == [int(i) for i in order[order != query][:10]]
