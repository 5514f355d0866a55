"""Fingerprints, fill-in-the-middle texts and conversation repair against plain versions, on small made-up tables."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from cinelake.llm import conversation_repair, fill_in_middle, order_minhash

ODD_TEXTS = [None, "", " ", "\t\n", "a", "  a b ", "é 😀 x\x1cy z", "has <S> inside", "< P> <M", "w " * 30_000, "x" * 9_000]


def words_of(size: int, seed: int) -> str:
    picked = random.Random(seed)
    return " ".join("".join(picked.choices("abcdefgh", k=5)) for _ in range(size))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_follow_edits_and_order(spark):
    text = words_of(400, 1)
    half = len(text) // 2
    changed = text[:half] + "zz" + text[half + 2 :]
    rows = [(text, text), (text, changed), (text, text[half:] + text[:half]), (text, words_of(400, 2)), (None, ""), (text * 12, text * 11 + changed)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    signed = pairs.select(order_minhash.fingerprint(F.col("a")).alias("a"), order_minhash.fingerprint(F.col("b")).alias("b"))
    equal, edited, swapped, other, empty, long = (r[0] for r in signed.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect())
    assert equal == empty == 1 and other < 0.1 and edited > 0.85 and long > 0.85
    # All k-mers are still there, so a plain MinHash would see no difference.
    assert 0.2 < swapped < 0.8


def test_fingerprint_selects_the_smallest_kmers_of_a_text():
    for text in ["", "a", "aaaaaaaaaaaa", words_of(1200, 3)]:
        hashes = order_minhash.kmer_hashes(text)
        seen: dict[int, int] = {}
        numbers = [seen.update({h: seen.get(h, -1) + 1}) or seen[h] for h in hashes.tolist()]
        assert order_minhash.occurrences(hashes).tolist() == numbers
        values = (order_minhash._mixed(hashes, order_minhash.occurrences(hashes)) >> order_minhash.np.uint64(32)).astype("uint32")
        size = min(2, len(values))
        hashed = values * order_minhash._FACTORS
        plain = hashed.argsort(axis=1, kind="stable")[:, :size]
        assert (order_minhash._smallest(values, size) == plain).all()


def test_fill_in_middle_equals_plain_cuts(spark, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS * 8)] + [(3, "\t\n", None), (None, "a b c", None)]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for i, text, _ in rows:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = sha256(f"42:{'' if i is None else i}")
        h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        expected.append((i, len(units), form, *lengths, sha256(output), sha256(text)))
    found = fill_in_middle.document_fill_in_middle(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert fill_in_middle.fill_in_middle(docs).columns[:3] == docs.columns


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Shortest path over all edits of ``(role, fault)`` turns, by cost and then by the edits' initials."""
    after = {0: 2, 1: 2, 2: 3, 3: 2}
    heap = [(0, "", 0, 0)]
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in (0, 3):
            return cost, edits
        heapq.heappush(heap, (cost + 2, edits + "I", at, after[last]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, after[last]))
                kept = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}.get(role, {}).get(last)
                if kept:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, kept))


@pytest.mark.parametrize("size", [1, 3, 4])
def test_block_tables_find_the_cheapest_edits(size):
    table = conversation_repair.BlockTable(size)
    picked = random.Random(size)
    for turns in range(9):
        for _ in range(60):
            symbols = bytes(picked.choices(range(9), [2, 1, 3, 3, 1, 1, 3, 3, 1], k=turns))
            known = [("suax"[(s - 1) % 4], "blank" if s == 0 else "truncated" if s > 4 else "") for s in symbols]
            assert table.solve(symbols) == cheapest_edits(known)


def test_repaired_conversations(spark):
    # Made-up conversations, damaged in every way.
    picked = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Yes. \t", " "]
    rows = [
        (conv, picked.choice([None, *range(9)]), picked.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), picked.choice(texts))
        for conv in range(60)
        for _ in range(picked.randint(1, 9))
    ]
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hi."), (70, None, None, None), (71, -5, "user", "a."), (71, 1 << 60, "assistant", "b.")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = turns.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repaired_digests(turns, ids).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", sha256("")) and found.pop(71)[0] == (1 << 60) + 4
    for conv, row in found.items():
        own = [(t, role or "", text or "") for c, t, role, text in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        faults, seen = [], set()
        for _, role, text in own:
            visible = text.strip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit = cheapest_edits([(r[1][:1], f) for r, f in zip(own, faults)])
        numbers = {r[0] for r in own} - {None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        repaired = list(conversation_repair.edited(audit, iter([r[1:] for r in own])))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert row == (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(lines))
    assert len(found) == 62 and conversation_repair.repaired_digests(turns.limit(0), ids.limit(0)).count() == 0
