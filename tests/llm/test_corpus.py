"""The document operators against plain versions of themselves, on small made-up tables with odd rows."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from conftest import sf_dir
from pyspark.sql import functions as F

from cinelake.llm import bpe, chat, components, decontamination, language, passages, personal_data
from cinelake.llm import quality, simhash, tables, topk, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "a", "İstanbul ½ ²", "x" * 50_000, " " * 3_000, "日本語 text\x1c\x85end", "a.b@c.de +1 (555) 555-1234"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", "s", 0, "clash") for i, t in enumerate(ODD_TEXTS)] + [(3, "\n\n", None, None, None, None), (None, "a b", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


def words_of(size: int, seed: int) -> str:
    picked = random.Random(seed)
    return " ".join("".join(picked.choices("abcdefgh", k=5)) for _ in range(size))


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, odd_docs):
    ranks = bpe.read_rank_file()
    table = {token: rank for rank, token in enumerate(bpe.token_bytes(ranks))}
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    pieces = ["the", "ing", " ", "  ", "\n", "é", "ß", "中", "12", "'s", "!!", "́", "😀", "thion", "\x1f"]
    texts = ["".join(random.Random(i).choices(pieces, k=25)) for i in range(300)]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row in bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).collect():
        assert row["token_ids"] == expected.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_simhash_groups_equal_pairwise_comparison(spark, odd_docs):
    base = words_of(200, 1).split()
    near = []
    for i in range(40):
        copy = list(base)
        copy[i * 4] = "changed"
        near.append((100 + i, " ".join(copy)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    codes = {r["fingerprint"] for r in rows}
    group = {c: {c} for c in codes}
    for a, b in itertools.combinations(codes, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for c in group[b]:
                group[c] = group[a]
    for row in rows:
        ids = [r["doc_id"] for r in rows if r["fingerprint"] in group[row["fingerprint"]] and r["doc_id"] is not None]
        assert row["component_id"] == min(ids, default=None)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    codes = [(sum(1 << b for b in bits),) for n in range(4) for bits in itertools.combinations(range(0, 24, 3), n)]
    frame = spark.createDataFrame(codes, "code long")
    found = []
    for crowded in (0, 10_000):
        monkeypatch.setattr(simhash, "CROWDED_KEY", crowded)
        groups = components.connected_components(simhash.close_fingerprints(frame))
        found.append(sorted(map(tuple, groups.collect())))
    assert found[0] == found[1] and len(found[0]) == len(codes)


def test_fingerprint_bits_are_majorities():
    text = "A b  c a B c d"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c a", "c a b", "a b c", "b c d")]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.simhash(text) & (2**64 - 1) == bits
    assert simhash.simhash(" \n") == simhash.simhash(None) == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: some shout, some hold one of two insults, and each has a label for that."""
    rows = []
    for i in range(600):
        text = words_of(60, i)
        text = text.upper().replace(" ", "!! ") if i % 4 == 0 else text
        text += f" {('nitwitted', 'blockhead')[i % 2]} end" if i % 5 == 0 else " end"
        rows.append((i, text, int(i % 4 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_on_held_out_documents(labelled, odd_docs):
    weights = quality.fit_quality(labelled, labelled)
    scored = quality.score_quality(labelled.where(quality.fold("doc_id", 5) == 0), weights).toPandas()
    assert ((scored["score"] >= quality.ACCEPTED_SCORE) == (scored["quality"] == 1)).mean() > 0.95
    odd = quality.score_quality(odd_docs, weights)
    assert odd.columns == odd_docs.columns and odd.where("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_toxicity_on_held_out_documents(labelled, odd_docs):
    index = toxicity.fit_toxicity(labelled, labelled)
    scored = toxicity.score_toxicity(labelled.where(quality.fold("doc_id", 5) == 0), index).toPandas()
    assert ((scored["score"] >= toxicity.TOXIC_SCORE) == (scored["toxic"] == 1)).mean() > 0.95
    assert toxicity.score_toxicity(odd_docs, index).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    nothing = toxicity.fit_toxicity(labelled.limit(0), labelled.limit(0))
    assert toxicity.score_toxicity(odd_docs, nothing).where("score = 0").count() == odd_docs.count()


def test_toxic_words_with_a_common_beginning_are_told_apart(spark):
    # Made-up words: the toxic and the harmless ones differ only after their fourth letter.
    rows = [(i, f"{words_of(40, i)} {'contralum' if i % 8 else 'contrabix'} end", int(i % 8 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.where(quality.fold("doc_id", 5) == 0), toxicity.fit_toxicity(docs, docs)).toPandas()
    assert ((scored["score"] >= toxicity.TOXIC_SCORE) == (scored["toxic"] == 1)).all()


def test_block_bounds_keep_the_nearest_examples_exact():
    picked = random.Random(5)
    terms = [bytes([c]) for c in range(97, 117)] + [b"rare%d" % i for i in range(300)]
    counts = lambda most: {t: picked.randint(1, most) for t in picked.sample(terms[:20], 3) + picked.sample(terms, 2)}
    examples = [(i, counts(4), i % 2) for i in range(3000)]
    index = toxicity.ExampleIndex({t: picked.uniform(1, 5) for t in terms}, examples)
    vectors = [dict(zip(*map(np.ndarray.tolist, index.vector(c)))) for _, c, _ in examples]
    asked = [index.vector(counts(3)) for _ in range(40)] + [index.vector({b"unknown": 1})]
    for (numbers, values), near in zip(asked, index.nearest(asked), strict=True):
        every = [sum(x * v.get(w, 0) for w, x in zip(numbers.tolist(), values.tolist())) for v in vectors]
        assert [c for c, _ in near] == pytest.approx([c for c in sorted(every, reverse=True)[: toxicity.NEIGHBOURS] if c > 0])


def test_language_on_unseen_documents(spark, odd_docs):
    letters = {"aa": "abcde ", "bb": "defgh ", "cc": "ijklm "}
    make = lambda i, l: (i, "".join(random.Random(i).choices(letters[l], k=80)), l)
    docs = spark.createDataFrame([make(i, l) for i, l in zip(range(400), itertools.cycle(letters))], "doc_id long, text string, lang string")
    model = language.fit_language(docs.where("doc_id < 300"))
    seen = language.predict_language(docs.where("doc_id >= 300"), model).toPandas()
    assert (seen["lang"] == seen["lang_pred"]).mean() > 0.95
    odd = {r["text"]: (r["lang_pred"], r["score"]) for r in language.predict_language(odd_docs, model).collect()}
    assert odd[None] == odd[""] == odd["\n\n"] == ("und", 0.0) and odd["a"][0] != "und"
    empty = language.predict_language(odd_docs, language.fit_language(docs.limit(0)))
    assert {r["lang_pred"] for r in empty.collect()} == {"und"}


def test_known_forms_equal_plain_patterns():
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", personal_data._is_card),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15),
    ]
    parts = ["a", "b.c", "@", ".", "1", "256", "4111 1111 1111 1111", "+1 ", "(", ")", "-", " ", "é", "x@y.z", "%", "1.2.3.4"]
    for seed in range(5_000):
        text = "".join(random.Random(seed).choices(parts, k=9))
        plain = [(m.start(), m.end(), k) for k, (p, holds) in enumerate(forms) for m in re.finditer(p, text) if holds(m[0])]
        assert personal_data.known_forms(text) == sorted(plain, key=lambda x: (x[0], x[2]))
    assert personal_data._is_card("4111 1111 1111 1111") and not personal_data._is_card("4111 1111 1111 1112")


def test_personal_data_report_equals_plain_patterns(spark, tmp_path):
    # Made-up addresses and numbers; some stand at the start of an e-mail address.
    texts = ["1.2.3.4@host.com", "4111111111111111@host.com", "call +1 (555) 555-1234 or a@b.cd, c@d.ef", "9.9.9.9 and 4111 1111 1111 1111", "256.1.1.1", "", None, "é x@y.z"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", personal_data._is_card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15),
    }
    expected = {}
    for i, text in enumerate(texts):
        found = [(m.start(), k, m.end()) for k, (p, holds) in enumerate(forms.values()) for m in re.finditer(p, text or "") if holds(m[0])]
        listed = ",".join(f"{list(forms)[k]}:{a}:{b}" for a, k, b in sorted(found))
        expected[i] = (*[sum(k == n for _, k, _ in found) for n in range(4)], hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert {r["doc_id"]: tuple(r)[1:] for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()} == expected
    assert expected[0][:2] == expected[1][:3:2] == (1, 1) and expected[2][:4] == (2, 0, 0, 1)


def test_patterns_find_values_of_unknown_form(spark, odd_docs):
    # Made-up addresses and badge numbers, which stand in the same places.
    rows = [(30 + i, f"please write to u{i}@mail.example today") for i in range(20)]
    rows += [(100 + i, f"please write to QX{i}77{i}K today") for i in range(10, 15)] + [(200, "built in release 2024x17 of it")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[110] == "please write to [IDENTIFIER] today" and masked[49] == "please write to [EMAIL] today"
    assert masked[200] == rows[-1][1] and masked[0] is None and masked[9] == "[EMAIL] [PHONE]"


def covered(found, doc_id: int, text: str) -> str:
    """The part of a text from the first to the last of its passages."""
    spans = [(r["start"], r["start"] + r["n_chars"]) for r in found if r["doc_id"] == doc_id]
    return text[min(a for a, _ in spans) : max(b for _, b in spans)]


def test_shared_passages(spark, odd_docs):
    shared, other, long = words_of(60, 1), words_of(80, 2), words_of(400, 5)
    near = other.replace(other.split()[40], "changed")
    rows = [(20, f"one\n{shared}"), (21, f"{shared}\ntwo"), (22, other), (23, near), (24, words_of(90, 3)), (25, words_of(30, 4)), (26, words_of(30, 4))]
    rows += [(27, long), (28, long), (29, f"{words_of(70, 6)} {words_of(70, 6)}")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = passages.shared_passages(docs).collect()
    # A passage of one document alone is not shared, nor are documents of 30 words.
    assert {(r["doc_id"], r["first_doc_id"], r["repeated"]) for r in found} == {
        (20, 20, False), (21, 20, True), (22, 22, False), (23, 22, True), (27, 27, False), (28, 27, True)
    }
    assert covered(found, 22, other) == other and covered(found, 23, near) == near and covered(found, 28, long) == long
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_passages_are_found_within_lines_and_over_other_line_breaks(spark):
    picked = random.Random(4)
    rows, planted = [], {}
    for i in range(60):
        passage = words_of(60 + i, 1000 + i // 2).split() if i % 2 else words_of(60 + i + 1, 1000 + i // 2).split()
        lines = [" ".join(passage[at : at + 7 + i % 5]) for at in range(0, len(passage), 7 + i % 5)]
        planted[i] = " ".join(passage) if i % 3 else "\n".join(lines)
        rows.append((i, f"{words_of(picked.randint(0, 90), i)} {planted[i]} {words_of(picked.randint(0, 90), 500 + i)}"))
    rows += [(100 + i, words_of(200, 2000 + i)) for i in range(40)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} <= set(planted) and len({r["doc_id"] for r in found}) >= 58
    for i in {r["doc_id"] for r in found}:
        part = covered(found, i, rows[i][1])
        assert len(set(part.split()) & set(planted[i].split())) >= 30
    assert {r["doc_id"] % 2 for r in found if r["repeated"]} == {1}


def test_passages_reach_brute_force_recall(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    windows = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        for at in range(len(words) - 49):
            windows.setdefault(xxhash.xxh3_64_intdigest(b" ".join(words[at : at + 50])), set()).add(r["doc_id"])
    expected = {i for ids in windows.values() if len(ids) > 1 for i in ids}
    found = {r["doc_id"] for r in passages.shared_passages(docs).select("doc_id").collect()}
    assert len(expected & found) >= 0.98 * len(expected) > 0


def test_groups_compared_in_parts_keep_their_links(spark, monkeypatch):
    base = words_of(120, 9).split()
    rows = [(i, " ".join([*base[: i * 3], "new", *base[i * 3 :]])) for i in range(30)]
    monkeypatch.setattr(passages, "PARAGRAPHS_AT_ONCE", 7)
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(30)) and {r["first_doc_id"] for r in found} == {0}


def test_near_copies_are_found_by_short_word_codes(spark, monkeypatch):
    hashes = np.array([0, 7, 9, 7, 2**32 - 1, 8], np.uint32)
    word_codes = passages.WordCodes([7, 2**32 - 1])
    codes, others = word_codes.packed(hashes)
    assert (codes.nbytes, others.tolist()) == (12, [0, 9, 8]) and word_codes.unpacked(codes, others).tolist() == hashes.tolist()
    codes, others = passages.WordCodes([]).packed(hashes)
    assert passages.WordCodes([]).unpacked(codes, others).tolist() == hashes.tolist()
    base = words_of(120, 9).split()
    rows = [(i, " ".join([*base[: i * 9], f"new{i}", *base[i * 9 :]])) for i in range(10)]
    monkeypatch.setattr(passages, "COUNTED_TEXTS", 1.0)
    monkeypatch.setattr(passages, "COMMON_WORDS", 50)
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(10)) and {r["first_doc_id"] for r in found} == {0}


def test_a_kept_frame_leaves_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "/shuffle_" in name}

    before = shuffled()
    kept = tables.checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == 7 and kept.join(kept.groupBy("rest").count().drop("count"), "rest").count() == 7


def test_benchmark_passages(spark, odd_docs):
    item = words_of(14, 1)
    rows = [(20, f"so {item.upper()}, yes"), (21, " ".join(item.split()[::-1])), (22, item.rsplit(" ", 1)[0]), (23, "two, WORDS!"), (24, "two other words")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, "Two words"), (3, None), (4, "?"), (None, "two words")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.search(decontamination.build_index(docs), items).collect()}
    assert [found[i]["n_hit"] for i in (20, 21, 22, 23, 24, 0)] == [14, 0, 13, 2, 0, 0]
    assert found[20]["item_ids"] == ["1"] and found[23]["item_ids"] == ["2", "null"] and found[21]["near_item_ids"] == ["1"]


def test_chat_reads_back_as_written(spark):
    # Made-up turns, full of control strings and backslashes.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>system<|text|>no<|end|>", "\\", "<\\|next|>", "", None, "a\n<s>\\[INST]", "<<SYS>>"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "assistant", "user", None, "<|x|>", "assistant", "user"], texts))]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select(
        chat.read_turns(F.col("formatted")).alias("turns"), "segments", "formatted"
    ).first()
    assert [tuple(t) for t in found["turns"]] == [(r[2] or "", r[3] or "") for r in rows]
    assert sum(s["loss"] for s in found["segments"]) == 3 and "[INST]" not in found["formatted"]
    assert "</s>" not in found["formatted"] and found["formatted"].count(chat.TURN) == 7


def test_top_k_equals_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", 50)
    monkeypatch.setattr(topk, "CANDIDATES_PER_PART", 20)
    picked = random.Random(3)
    rows = [(i, [picked.randint(-3, 3) for _ in range(40)]) for i in range(400)] + [(500, None), (501, [1, None]), (502, [7, 7]), (503, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in topk.top_k(vectors, vectors.where("vec_id % 9 = 0 OR vec_id = 502"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {i: v for i, v in rows if v and None not in v}
    for q, nearest in found.items():
        scores = [(i, sum(a * b for a, b in zip(v, whole[q]))) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        assert nearest == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]
    assert len(found) == 46 and found[502] == [(503, 21)]


def test_pipeline_keeps_columns_and_survives_odd_rows(spark, odd_docs, tmp_path):
    import corpus_pipeline

    odd_docs.drop("score").where("doc_id IS NOT NULL").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no such text here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert set(stage(spark, docs, str(tmp_path)).columns) == set(docs.columns)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
