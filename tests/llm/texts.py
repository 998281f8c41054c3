"""Small made-up documents and plain versions of the operators to compare with."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, size int"


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with extra columns whose names the operators also use inside."""
    full = [(i, t, None, f"s{k % 3}" if k % 5 else None, None, "x", k) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{int(draw.paretovariate(0.6)) % vocabulary}" for _ in range(words)]


def lowered_words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def components(sets: list[frozenset], percent: int) -> list[int]:
    """For each set the first one that it is linked to; an empty set stands alone."""
    near = defaultdict(set)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            near[a].add(b)
            near[b].add(a)
    root = list(range(len(sets)))
    for start in range(len(sets)):
        waiting = [start] if root[start] == start else []
        while waiting:
            for other in near[waiting.pop()]:
                if root[other] > start:
                    root[other] = start
                    waiting.append(other)
    return root
