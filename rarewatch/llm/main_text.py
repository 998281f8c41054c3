"""Extract a page's article by a minimum cut over its text blocks.

Each block costs something when labelled article and something when labelled
boilerplate; neighbours, and blocks of one element, cost something when their
labels differ.  The cheapest labelling is a minimum cut between two terminals.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from rarewatch.llm.html_blocks import Block, page_blocks


@dataclass(frozen=True)
class BlockCosts:
    """Weights of the classifier's evidence, positive for article, and the
    smoothness capacities."""

    base: float = 0.2
    in_article: float = 3.0
    in_furniture: float = -12.0
    per_word: float = 0.1
    most_words: int = 25
    all_links: float = -4.0
    sentence_end: float = 0.5
    heading: float = 0.5
    legal: float = -3.0
    next_block: float = 0.8
    same_element: float = 0.5


_LEGAL = ("©", "all rights reserved", "accept cookies", "we use cookies", "this site uses cookies")


def article_evidence(block: Block, costs: BlockCosts) -> float:
    """The classifier's log odds that ``block`` belongs to the article."""
    text, words = block.text, block.text.count(" ") + 1
    score = costs.base + costs.per_word * min(words, costs.most_words)
    score += costs.in_article if block.zone > 0 else costs.in_furniture if block.zone < 0 else 0.0
    score += costs.all_links * min(1.0, block.link_chars / len(text))
    score += costs.sentence_end if text[-1] in ".!?…。" else 0.0
    score += costs.heading if block.heading else 0.0
    if block.zone == 0 and words < 30 and any(mark in text.lower() for mark in _LEGAL):
        score += costs.legal
    return score


def cheapest_labels(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the article side of the minimum cut.

    A node whose evidence outweighs all its edges has a certain label: it goes
    first, and its edges turn into evidence for its neighbours.  Maximum flow
    decides the nodes that are left.
    """
    margin = list(evidence)
    near: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    label: list[bool | None] = [None] * len(margin)
    waiting = deque(range(len(margin)))
    while waiting:
        node = waiting.popleft()
        if label[node] is not None or abs(margin[node]) < sum(near[node].values()):
            continue
        label[node] = margin[node] >= 0
        for other, capacity in near[node].items():
            margin[other] += capacity if label[node] else -capacity
            del near[other][node]
            waiting.append(other)
        near[node] = {}
    rest = [i for i, known in enumerate(label) if known is None]
    if rest:
        article_side = _source_side(rest, margin, near)
        for node in rest:
            label[node] = node in article_side
    return [bool(x) for x in label]


def _source_side(nodes: list[int], margin: list[float], near: list[dict[int, float]]) -> set[int]:
    """Shortest augmenting paths from the article terminal to the other one; the
    nodes still reachable afterwards are the article."""
    room = {n: dict(near[n]) for n in nodes}
    supply = {n: margin[n] for n in nodes if margin[n] > 0}
    demand = {n: -margin[n] for n in nodes if margin[n] < 0}
    while True:
        came: dict[int, int | None] = {n: None for n, left in supply.items() if left > 1e-9}
        waiting, end = deque(came), None
        while waiting and end is None:
            node = waiting.popleft()
            if demand.get(node, 0.0) > 1e-9:
                end = node
                break
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    waiting.append(other)
        if end is None:
            return set(came)
        path = [end]
        while (previous := came[path[-1]]) is not None:
            path.append(previous)
        steps = list(zip(path[1:], path, strict=False))
        flow = min([supply[path[-1]], demand[end], *(room[a][b] for a, b in steps)])
        supply[path[-1]] -= flow
        demand[end] -= flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow


def article_text(page: str | None, costs: BlockCosts = BlockCosts()) -> str:
    """The article's blocks in page order, one to a line; empty if there is none."""
    blocks = page_blocks(page or "")
    edges = [(i, i + 1, costs.next_block) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.home in last:
            edges.append((last[block.home], i, costs.same_element))
        last[block.home] = i
    labels = cheapest_labels([article_evidence(b, costs) for b in blocks], edges)
    return "\n".join(block.text for block, keep in zip(blocks, labels, strict=True) if keep)


def extract_main_text(
    pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"), costs: BlockCosts = BlockCosts()
) -> DataFrame:
    """``(*keep, text)`` for every row of ``pages``.

    A null or empty page, or one without an article, has an empty text.  Each
    input row gives one row, repeated rows included; other columns are ignored.
    """
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep) + ", text string"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page, costs) for page in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=[*keep, "text"])

    return pages.select(html_col, *keep).mapInArrow(extract, schema)
