"""Find and remove personal data, and the words that would give it away.

Patterns mark the protected entities: mail and network addresses, card and phone
numbers.  A word reveals an entity when the corpus shows that where the word
stands, the entity tends to stand too.  The measure is the pointwise mutual
information of word and entity as a share of the entity's own information; it is
1 if the word never occurs without the entity.  Words at or above a threshold are
marked as well.  All of it is built-in column work.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.components import component_roots
from rarewatch.llm.spans import SPAN_TYPE
from rarewatch.llm.tables import stored

_MAIL_NAME = "A-Za-z0-9._%+-"
#: Possessive forms find what the plain ones would, in one pass and without
#: recursion.  A card number of fewer than 12 digits can't pass, so it is not matched.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL_NAME}]))[{_MAIL_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Shortest word that is weighed.
TERM_CHARS = 3
#: Texts are near copies if they share so many hundredths of their pairs of words.
COPY_PERCENT = 70
#: Hash minima to a band, and bands; near copies have a band in common.
BAND_ROWS, BANDS = 4, 20
#: Matches whose lengths are added up together to place later ones.
BLOCK = 256
_WORD_BREAK = r"[^\p{L}\p{N}]+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    values = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    doubled = F.transform(values, lambda c, i: c.cast("int") * (F.lit(1) + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda t, v: t + v - F.when(v > 9, 9).otherwise(0))
    return total % 10 == 0


def _small_parts(address: Column) -> Column:
    parts = F.transform(F.split(address, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def _valid(spans: str, kind: str) -> Column:
    """The spans whose value passes the kind's own check."""
    if kind == "ip":
        return F.filter(spans, lambda s: _small_parts(s["value"]))
    if kind == "card":
        return F.filter(
            spans, lambda s: F.length(_digits(s["value"])).between(12, 19) & _passes_luhn(_digits(s["value"]))
        )
    if kind == "phone":
        return F.filter(spans, lambda s: F.length(_digits(s["value"])).between(9, 15))
    return F.col(spans)


def _bound(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), build), 1)


def _sum(values: Column, first: Column, stop: Column) -> Column:
    """Sum of ``values`` from place ``first`` up to, not including, ``stop``."""
    return F.aggregate(
        F.sequence(first, stop), F.lit(0).cast("bigint"), lambda t, i: t + F.when(i < stop, F.get(values, i)).otherwise(0)
    )


def _starts(sizes: Column) -> Column:
    """The sum of all earlier ``sizes`` for each place, from sums of whole blocks and
    of the places before it in its own block."""

    def block_sums(s: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(s) / BLOCK).cast("int"))
        return F.transform(blocks, lambda b: _sum(s, b * BLOCK, F.least((b + 1) * BLOCK, F.size(s))))

    def place(s: Column, blocks: Column) -> Column:
        return F.transform(s, lambda _, i: F.get(blocks, F.floor(i / BLOCK).cast("int")) + _sum(s, i - i % BLOCK, i))

    def block_starts(sums: Column) -> Column:
        return F.transform(sums, lambda _, b: _sum(sums, F.lit(0), b))

    return _bound(sizes, lambda s: _bound(_bound(block_sums(s), block_starts), lambda blocks: place(s, blocks)))


def _matches(docs: DataFrame, kind: str, text: str, pattern: Column, present: Column) -> DataFrame:
    """``docs`` with ``_<kind>``: the matches as ``struct<kind, start, end, value>``.

    The pieces between matches and the matches themselves add up to the offsets.
    """
    pieces = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("between")
    )

    def spans(p: Column) -> Column:
        def before(i: Column) -> Column:
            return F.length(F.get(p["between"], i)).cast("bigint")

        def span(starts: Column, match: Column, i: Column) -> Column:
            start = F.get(starts, i) + before(i)
            return F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("value")
            )

        sizes = F.transform(p["match"], lambda match, i: before(i) + F.length(match))
        return _bound(_starts(sizes), lambda starts: F.transform(p["match"], lambda match, i: span(starts, match, i)))

    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, value: string>>")
    return docs.withColumn(f"_{kind}", F.when(present, _bound(pieces, spans)).otherwise(none))


def find_entities(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``entities``, an array of ``struct<kind, start, end, value>``."""
    present = {
        "email": F.contains(F.col(text), F.lit("@")),
        "phone": F.contains(F.col(text), F.lit("+")),
        "ip": F.col(text).rlike(r"[0-9]\.[0-9]++\.[0-9]"),
        "card": F.col(text).rlike(r"[0-9](?:[ -]?[0-9]){11}"),
    }
    for kind, pattern in PATTERNS.items():
        docs = _matches(docs, kind, text, F.lit(pattern), F.coalesce(present[kind], F.lit(False)))
        docs = docs.withColumn(f"_{kind}", _valid(f"_{kind}", kind))
    columns = [f"_{kind}" for kind in PATTERNS]
    return docs.withColumn("entities", F.concat(*columns)).drop(*columns)


def _terms(text: Column) -> Column:
    return F.split(F.lower(text), _WORD_BREAK)


def _originals(texts: DataFrame, holders: DataFrame) -> DataFrame:
    """``(text_key, original)`` for the texts with a near copy that holds the same
    entity; near copies have one ``original``.

    Texts that share an entity and a band are each compared with the first of them,
    so a group of copies costs no more than its size.
    """
    pairs = F.array_distinct(
        _bound(_terms(F.col("text")), lambda words: F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    )
    paired = stored(texts.select("text_key", pairs.alias("pairs")), "word-pairs")
    draw = random.Random(5)
    seeds = F.array(*(F.lit(draw.getrandbits(63)) for _ in range(BAND_ROWS * BANDS)))
    minima = F.transform(seeds, lambda seed: F.array_min(F.transform("pairs", lambda pair: pair.bitwiseXOR(seed))))
    banded = paired.select("text_key", minima.alias("minima")).select(
        "text_key", F.posexplode(F.array(*(F.xxhash64(F.slice("minima", 1 + b * BAND_ROWS, BAND_ROWS)) for b in range(BANDS))))
    )
    met = stored(banded.join(holders.select("text_key", "entity"), "text_key"), "bands")
    first = met.groupBy("entity", "pos", "col").agg(F.min("text_key").alias("first"), F.count(F.lit(1)).alias("texts"))
    met = met.join(first.where("texts > 1"), ["entity", "pos", "col"]).where("text_key != first")
    common = F.size(F.array_intersect("pairs", "first_pairs"))
    links = (
        met.select("text_key", "first")
        .distinct()
        .join(paired, "text_key")
        .join(paired.select(F.col("text_key").alias("first"), F.col("pairs").alias("first_pairs")), "first")
        .where(100 * common >= COPY_PERCENT * (F.size("pairs") + F.size("first_pairs") - common))
    )
    roots = component_roots(links.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    return roots.select(F.col("node").alias("text_key"), F.col("root").alias("original"))


def revealing_terms(
    protected: DataFrame, corpus: DataFrame, documents: int, threshold: float, least_texts: int
) -> DataFrame:
    """``(text_key, term)`` where the term gives away an entity of that text.

    ``protected`` has ``text_key``, ``text`` and ``entities``; ``corpus`` has the
    ``text`` of all ``documents`` rows.  A pair needs ``least_texts`` independent
    texts that hold both.  Near copies count as one text: they repeat all their
    words, whether or not these have to do with the entity.

    A word in many documents can't reveal an entity in few, whatever they share, so
    only words rare enough for the entity are paired with it.
    """
    texts = protected.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"), F.first("entities").alias("entities")
    )
    values = F.array_distinct(F.transform("entities", lambda e: F.lower(e["value"])))
    texts = stored(texts.select("text_key", "copies", "text", values.alias("values")), "protected")
    holders = texts.select("text_key", "copies", F.explode("values").alias("entity"))
    spread = (
        holders.groupBy("entity")
        .agg(F.sum("copies").alias("entity_docs"), F.count(F.lit(1)).alias("texts"))
        .where((F.col("entity_docs") < documents) & (F.col("texts") >= least_texts))
        .drop("texts")
    )
    spread = stored(spread, "entity-counts")
    known = F.log(F.lit(float(documents)) / F.col("entity_docs"))
    least_known = spread.agg(F.min(known)).first()[0]
    if least_known is None:
        return texts.select("text_key", F.lit("").alias("term")).limit(0)
    holders = stored(holders.join(spread, "entity"), "holders")
    texts = stored(texts.select("text_key", "text").join(holders, "text_key", "left_semi"), "shared-entities")
    holders = holders.join(_originals(texts, holders), "text_key", "left")
    holders = holders.withColumn("original", F.coalesce("original", "text_key"))
    # What a word could share with an entity if it never stood without it.
    at_most = F.log(F.lit(float(documents)) / F.col("term_docs"))
    term = F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")
    term_docs = (
        corpus.select(term)
        .where(F.length("term") >= TERM_CHARS)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("term_docs"))
        .where(at_most >= threshold * least_known)
    )
    rare = stored(texts.select("text_key", term).join(term_docs, "term"), "rare-words")
    pairs = (
        rare.join(holders, "text_key")
        .where(at_most >= threshold * known)
        .groupBy("entity", "term", "entity_docs", "term_docs", "original")
        .agg(F.sum("copies").alias("both_docs"))
        .groupBy("entity", "term", "entity_docs", "term_docs")
        .agg(F.sum("both_docs").alias("both_docs"), F.count(F.lit(1)).alias("texts"))
    )
    shared = F.log(F.lit(float(documents)) * F.col("both_docs") / (F.col("entity_docs") * F.col("term_docs")))
    revealing = pairs.where((F.col("texts") >= least_texts) & (shared >= threshold * known))
    return (
        holders.join(revealing.select("entity", "term"), "entity")
        .select("text_key", "term")
        .join(rare, ["text_key", "term"], "left_semi")
        .distinct()
    )


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.9,
    least_texts: int = 3,
) -> DataFrame:
    """``(id_col, spans)`` for every row: the entities, and as kind ``term`` the
    words of the same text that reveal one of them.

    A text without an entity has no spans, and so have null and empty texts.
    Repeated rows are kept.  Terms that overlap an entity are left to it.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = find_entities(source, "text")
    # Only texts with an entity are needed again.
    has_entity = F.size("entities") > 0
    found = stored(marked.select("id", "entities", F.when(has_entity, F.col("text")).alias("text")), "entities")
    protected = found.where("text is not null").withColumn("text_key", F.sha2("text", 256))
    quoted = F.concat(F.lit(r"\Q"), F.col("term"), F.lit(r"\E"))
    revealed = (
        revealing_terms(protected, source, found.count(), threshold, least_texts)
        .groupBy("text_key")
        .agg(F.array_join(F.array_sort(F.collect_set(quoted)), "|").alias("any_term"))
    )
    # Rows without a text to look up are spread by id instead of sharing the null key.
    key = F.coalesce(F.sha2("text", 256), F.xxhash64("id").cast("string"))
    rows = found.withColumn("text_key", key).join(revealed, "text_key", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("any_term"), F.lit(r")(?![\p{L}\p{N}])"))
    rows = _matches(rows, "term", "text", pattern, F.col("any_term").isNotNull())
    free = F.filter(
        "_term",
        lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])),
    )
    spans = F.transform(F.concat("entities", free), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.select(F.col("id").alias(id_col), spans.cast(SPAN_TYPE).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with entities generalised to their kind in brackets and revealing
    terms removed; of overlapping spans the first counts."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        taken = F.struct(F.concat(state["done"], before, label).alias("done"), span["end"].alias("at"))
        return F.when(span["start"] >= state["at"], taken).otherwise(state)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(ordered, start, step, lambda s: F.concat(s["done"], F.substr(text, (s["at"] + 1).cast("int"))))
