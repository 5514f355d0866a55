"""Personal data: fixed forms, and further identifiers learnt from the contexts in which these stand.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They seed a graph of values and lexical patterns (the word before, the word
after, the key in front of an equals sign, the make-up of the value). Patterns
whose values are mostly known identifiers vouch for their other values, round
after round, so that keys, passwords and tokens of unknown form are found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import checkpointed, read_table

#: Kinds by form, in their fixed order, and the kind of what patterns find.
KINDS = ["email", "ip", "card", "phone"]
LEARNT_KIND = "identifier"

ROUNDS = 3
#: A pattern counts once so many values that are known or vouched for have it.
PATTERN_SUPPORT = 3
ACCEPTED_SCORE = 0.5
#: Other values with a digit are looked at from this length on.
SHORTEST_VALUE = 6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\w+")
_SIGNS = "\"'`.,;:!?()[]{}<>*#&$%|"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _is_card(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address.split("."))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of everything that has a known form, in order."""
    found = [(a, b, 0) for a, b in _emails(text)]
    if _DIGITS.search(text):
        found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [(m.start(), m.end(), 2) for m in _CARD.finditer(text) if _is_card(m[0])]
        found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], x[2]))


def _make_up(value: str) -> str:
    """Which characters a value consists of, and its length."""
    kinds = {"9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in value}
    return "".join(sorted(kinds)) + str(len(value))


def _patterns(text: str, start: int, end: int, key: str) -> list[str]:
    """The lexical patterns around a value; a word is looked for within 80 characters."""
    found = [f"made of {_make_up(text[start:end])}"]
    start -= len(key)
    before, after = _WORD.findall(text[max(0, start - 80) : start]), _WORD.search(text[end : end + 80])
    found += [f"key {key}"] if key else []
    found += [f"after {before[-1].lower()}"] if before else []
    return found + ([f"before {after[0].lower()}"] if after else [])


def other_values(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """``(start, end, key)`` of words with a digit that overlap no known form; the key is what ends in = or : before."""
    taken, found, last, at = known, [], 0, 0
    for digits in _DIGITS.finditer(text):
        if digits.start() < last:
            continue
        start, end = digits.span()
        while start > last and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        last = end
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if any(a < end and b > start for a, b, _ in taken[at : at + 8]):
            continue
        word = text[start:end]
        cut = max(word.rfind("="), word.rfind(":")) + 1
        value = word[cut:].lstrip(_SIGNS)
        start = end - len(value)
        value = value.rstrip(_SIGNS)
        if len(value) >= SHORTEST_VALUE and _DIGITS.search(value):
            found.append((start, start + len(value), word[:cut]))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: ``spans`` of known form, and ``values``, known and other, with their patterns."""

    @F.pandas_udf(
        "spans array<struct<start:int,kind:int,end:int>>, "
        "values array<struct<start:int,end:int,known:boolean,value:string,patterns:array<string>>>"
    )
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                spans = known_forms(text)
                values = [(a, b, True, text[a:b], _patterns(text, a, b, "")) for a, b, _ in spans]
                values += [(a, b, False, text[a:b], _patterns(text, a, b, key)) for a, b, key in other_values(text, spans)]
                rows.append(
                    (
                        [dict(zip(("start", "end", "kind"), s)) for s in spans],
                        [dict(zip(("start", "end", "known", "value", "patterns"), v)) for v in values],
                    )
                )
            yield pd.DataFrame(rows, columns=["spans", "values"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), scan("text").alias("found")).select(
        "doc_id", "text_hash", "found.*"
    )


def learnt_values(values: DataFrame) -> DataFrame:
    """The ``value``s of no known form that reliable patterns vouch for.

    ``values`` has ``(value, known, patterns)``. The first patterns are those of
    several known forms, trusted by their share among the pattern's distinct
    values. A value scores as its most trusted pattern. In each round, patterns
    not yet judged are trusted by the mean score of their values that have one,
    and so vouch for values whose other patterns tell nothing.
    """
    edges = checkpointed(
        values.select("value", "known", F.explode("patterns").alias("pattern"))
        .groupBy("value", "pattern")
        .agg(F.max("known").alias("known"))
    )
    known = F.count_if("known")
    patterns = checkpointed(
        edges.groupBy("pattern")
        .agg((known / (F.count("*") + 1)).alias("trust"), known.alias("support"))
        .where(F.col("support") >= PATTERN_SUPPORT)
        .drop("support")
    )
    others = edges.where("NOT known").select("value", "pattern")
    for _ in range(ROUNDS):
        scores = others.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("score"))
        accepted = F.count_if(F.col("score") >= ACCEPTED_SCORE)
        found = (
            others.join(patterns, "pattern", "left_anti")
            .join(scores, "value")
            .groupBy("pattern")
            .agg((F.sum("score") / (F.count("*") + 0.5)).alias("trust"), accepted.alias("support"))
            .where(F.col("support") >= PATTERN_SUPPORT)
            .drop("support")
        )
        patterns = checkpointed(patterns.union(found))
    return others.join(patterns.where(F.col("trust") >= ACCEPTED_SCORE), "pattern").select("value").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, spans)`` for every row of ``(doc_id, text)``, repeated rows included.

    ``spans`` is an array of ``(start, kind, end)`` in code points, the end
    exclusive, ordered by start and kind; the kind is a number into ``KINDS``,
    or the next one for what patterns found. Null and empty texts have none.
    """
    scanned = checkpointed(_scan(docs).withColumn("row", F.monotonically_increasing_id()))
    values = scanned.select("row", F.explode("values").alias("v")).select("row", "v.*")
    learnt = (
        values.where("NOT known")
        .join(learnt_values(values), "value")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("learnt"))
    )
    both = F.concat("spans", F.coalesce("learnt", F.array().cast("array<struct<start:int,kind:int,end:int>>")))
    return scanned.join(learnt, "row", "left").select("doc_id", "text_hash", F.array_sort(both).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets; other columns stay."""
    spans = find_personal_data(docs.select("doc_id", "text")).where(F.size("spans") > 0)
    spans = spans.dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash"), F.col("spans").alias("__spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_hash"))

    @F.pandas_udf("string")
    def mask(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([masked(t, s) for t, s in zip(texts, found)], dtype=object)

    return docs.join(spans, same, "left").withColumn("text", mask("text", "__spans")).select(*docs.columns)


def masked(text: str | None, spans) -> str | None:
    """A text with its spans replaced; of overlapping spans, one replacement covers all."""
    if text is None or spans is None:
        return text
    parts, last = [], 0
    for span in spans:
        if span["start"] >= last:
            parts += [text[last : span["start"]], f"[{[*KINDS, LEARNT_KIND][span['kind']].upper()}]"]
        last = max(last, span["end"])
    return "".join([*parts, text[last:]])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    names = F.array(*map(F.lit, [*KINDS, LEARNT_KIND]))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    of_kind = lambda number: F.filter("spans", lambda s: s["kind"] == number)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
