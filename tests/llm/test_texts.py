"""Operators on document texts, against plain versions and held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

import corpus_pipeline
from harvestkit.llm.decontamination import contaminated, tile, without_benchmark
from harvestkit.llm.language import identify_languages, learn_languages
from harvestkit.llm.personal_data import find_personal_data, redact, telling_phrases
from harvestkit.llm.quality import judge
from harvestkit.llm.simhash import fingerprint, linked_groups, near_duplicates
from harvestkit.llm.storage import drawn

DOCS = "doc_id long, text string, lang string, source string, score string, kept string, n int, known string"
ODD = [None, "", " \n\t", "a b", "a a a a a a", "x" * 3000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", "clash", "clash", i, "clash") for i, t in enumerate(texts)], DOCS)


def words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=5)) for _ in range(n)]


def test_tiles_are_longest_first_and_never_overlap():
    draw = random.Random(2)
    for _ in range(200):
        item, text = (np.array(draw.choices(range(3), k=draw.randint(1, 25))) for _ in range(2))
        tiles = tile(item, text, 3)
        assert [t[2] for t in tiles] == sorted((t[2] for t in tiles), reverse=True)
        for side in (0, 1):
            used = Counter(p for t in tiles for p in range(t[side], t[side] + t[2]))
            assert not used or max(used.values()) == 1
        assert all((item[i:i + n] == text[j:j + n]).all() for i, j, n in tiles)
        shared = [n for n in range(3, 26) if {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} & {tuple(text[i:i + n]) for i in range(len(text) - n + 1)}]
        assert max(shared, default=0) == max((t[2] for t in tiles), default=0)


def test_reordered_passages_are_found(spark):
    item, other = words(1, 30), words(2, 300)
    texts = [" ".join(other[:50] + item[15:] + other[50:60] + item[:15]).upper(), " ".join(item[:20] + other), " ".join(other),
             ", ".join(item), *ODD]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (5, " ".join(item)), (6, None), (7, "too short"), (8, "a a a a a a a a a")], "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        rows = contaminated(docs(spark, texts), benchmark, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id, r.n_tiles) for r in rows) == [(0, 5, 2), (3, 5, 1)]
    assert contaminated(docs(spark, texts), benchmark.limit(0)).collect() == []
    assert {r.doc_id for r in without_benchmark(docs(spark, texts), benchmark).collect()} == set(range(len(texts))) - {0, 3}


def test_passages_without_spaces_are_found(spark):
    item = "".join(random.Random(4).sample([chr(c) for c in range(0x4E00, 0x4F00)], 24))
    texts = [f"前文。{item[:12]}，{item[12:]}后文", item[:8] + "别的内容", "別の文です", "ที่นี่"]
    benchmark = spark.createDataFrame([(1, item), (2, "三个字")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs(spark, texts), benchmark).collect()] == [(0, 1)]


def test_contamination_like_plain_coverage(spark):
    """Documents that hold all of an item, and none that share no five words with it."""
    items = {n: words(300 + n, 25) for n in range(6)}
    draw = random.Random(6)
    texts, want = [], set()
    for doc_id in range(60):
        held = [n for n in items if draw.random() < 0.2]
        parts = [w for n in held for w in (words(1000 + doc_id * 10 + n, 8), items[n])]
        texts.append(" ".join(w for part in parts for w in part) + " " + " ".join(words(5000 + doc_id, 20)))
        want |= {(doc_id, n) for n in held}
    runs = lambda ws: {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}
    assert want == {(d, n) for d, t in enumerate(texts) for n, item in items.items() if runs(item) <= runs(t.split())}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = contaminated(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and {r.coverage for r in found} == {1.0}


def test_small_shares_still_draw_rows(spark):
    assert 0 < spark.range(3_000_000).where(drawn(3e-6, "id")).count() < 60


def test_a_rare_language_is_learned(spark):
    rows = [("aa", " ".join(words(s, 6, "abcde"))) for s in range(3000)] + [("bb", " ".join(words(s, 60, "vwxyz"))) for s in range(2)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"), documents_per_language=20)
    found = identify_languages(docs(spark, [" ".join(words(99, 60, "vwxyz"))]), model).first()
    assert found.lang_pred == "bb"


def test_languages_of_held_out_texts(spark):
    texts = {"aa": lambda s: " ".join(words(s, 60, "abcde")), "bb": lambda s: " ".join(words(s, 60, "vwxyz"))}
    learned = spark.createDataFrame([(lang, text(s)) for s in range(20) for lang, text in texts.items()] + [(None, "q"), ("aa", None)], "lang string, text string")
    model = learn_languages(learned)
    new = [texts["aa"](99), texts["bb"](98), texts["aa"](97) + " " + texts["aa"](96) + " " + texts["bb"](95), *ODD, "123 !"]
    rows = sorted(identify_languages(docs(spark, new), model).collect())
    assert [r.lang_pred for r in rows[:3]] == ["aa", "bb", "aa"]
    assert set(rows[2].languages) == {"aa", "bb"} and 0.5 < rows[2].score < 0.8
    assert [r.lang_pred for r in rows[3:6]] + [rows[-1].lang_pred] == ["und"] * 4
    assert {r.lang_pred for r in identify_languages(docs(spark, new), learn_languages(learned.limit(0))).collect()} == {"und"}


def test_groups_in_tiles_match_all_pairs():
    draw = np.random.default_rng(7)
    for n, distance in ((0, 2), (1, 2), (60, 1), (150, 2), (150, 3)):
        # Walks of one bit at a time, so that groups reach further than single links.
        values = np.cumsum(draw.integers(0, 2, n)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        values ^= np.uint64(1) << draw.integers(0, 64, n).astype(np.uint64)
        group = list(range(n))
        for _ in range(n):
            group = [min(group[j] for j in range(n) if int(values[i] ^ values[j]).bit_count() <= distance) for i in range(n)]
        for tile in (7, 1024):
            assert linked_groups(values, distance, tile).tolist() == group


def test_near_duplicate_groups_match_all_pairs(spark):
    base = words(3, 400)
    texts = [" ".join(base[:k] + words(k, 1) + base[k + 1:]) for k in range(0, 400, 20)] + [" ".join(words(s, 50)) for s in range(30)] + ODD + ODD
    prints = [fingerprint(t and t.encode()) for t in texts]
    for text, found in zip(texts, prints):
        w = (text or "").lower().split()
        h = [xxh64_intdigest(s.encode(), 42) for s in ([" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else []))]
        assert found == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    for distance, bucket_limit in ((2, 4096), (3, 1)):
        group = list(range(len(texts)))
        for _ in texts:
            group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= distance) for i in range(len(texts))]
        rows = sorted(near_duplicates(docs(spark, texts), distance=distance, bucket_limit=bucket_limit).collect())
        assert [r.component_id for r in rows] == group and [int(r.fingerprint, 16) for r in rows] == prints
    assert near_duplicates(docs(spark, [])).collect() == []


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(words(s, 80)) for s in range(120)]
    texts = [*good, " ".join(w + "###" for w in good[0].split()), "\n".join(["one two three"] * 40), "a b a b a b\n\na b\n\t\n", *ODD]
    rows = sorted(judge(docs(spark, texts), ["doc_id"]).collect())
    for text, row in zip(texts, rows):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) for k in range(3) if windows[tuple(w[i:i + 3])] > 1}
        assert tuple(row)[1:6] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert all(r.kept for r in rows[:120]) and not any(r.kept for r in rows[120:])
    assert judge(docs(spark, []), ["doc_id"]).collect() == []


def test_a_source_with_many_bad_documents_sets_no_norm(spark):
    good = [" ".join(words(s, 80)) for s in range(400)]
    rows = [(i, " ".join(w + "###" for w in t.split()) if i < 45 else t, "en", "bad" if i < 150 else "good") for i, t in enumerate(good)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"]).collect()
    assert {r.doc.doc_id for r in judged if not r.kept} == set(range(45))


def test_the_only_source_of_a_language_sets_no_norm_by_its_bad_third(spark):
    rows = [(i, " ".join(w + "###" * (i < 140) for w in words(i, 80)), "en", "only") for i in range(400)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"]).collect()
    assert {r.doc.doc_id for r in judged if not r.kept} == set(range(140))


def test_personal_data_is_found_and_redacted(spark):
    # Addresses, numbers and keys are made up for the test.
    keys = [f"{i:032x}"[::-1] + "a1" for i in range(1, 12)]
    texts = [f"use secret {k} here" for k in keys] + [
        "my secret: no; use secret AB-4711-XY now", "mail a@b.co_c@d.com é 1.2.3.4 and 1.2.3.256", "card 4111 1111 1111 1111, +49 (0)30 1234567", *ODD]
    rows = {r.doc.doc_id: r for r in find_personal_data(docs(spark, texts), ["doc_id"]).collect()}
    spans = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in rows[i].spans]
    assert spans(11) == [(4, "AB-4711-XY")] and rows[11].known == []
    assert spans(12) == [(0, "a@b.co"), (0, "_c@d.com"), (1, "1.2.3.4")]
    assert spans(13) == [(2, "4111 1111 1111 1111"), (3, "+49 (0)30 1234567")]
    assert all(rows[i].spans == [] for i in range(14, 14 + len(ODD)))
    clean = {r.doc_id: r.text for r in redact(docs(spark, texts)).collect()}
    assert clean[13] == "card [CARD], [PHONE]" and clean[0] == "use secret [ID] here"
    assert [clean[i] for i in range(14, 14 + len(ODD))] == ODD
    assert find_personal_data(docs(spark, []), ["doc_id"]).collect() == []


def test_known_formats_like_plain_patterns(spark):
    """Random strings of the characters that matter, against the formats written plainly."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    draw = random.Random(12)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 60)))
             for letters in ("a1.@-é ", "12.. ", "0123456789-  ", "+1234567890() ", "a@.+1 5-") for _ in range(400)]
    rows = {r.doc.doc_id: r.known for r in find_personal_data(docs(spark, texts), ["doc_id"]).collect()}
    total = Counter()
    for n, text in enumerate(texts):
        want = [(kind, m.start(), m.end()) for kind, (pattern, valid) in enumerate(plain)
                for m in re.finditer(pattern, text) if valid(m[0])]
        assert [tuple(k) for k in rows[n]] == want, text
        total.update(kind for kind, *_ in want)
    assert all(total[kind] >= 10 for kind in range(4))


def test_known_data_of_every_format_teach_their_phrase(spark):
    # Addresses and numbers are made up for the test.
    known = {"write to": [f"{n}@example.org" for n in ("anna", "ben", "cleo", "dora", "emil")],
             "now call": [f"+49 (0)30 12345{n}" for n in range(10, 15)],
             "she paid": ["4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "5105 1051 0510 5100", "4222 2222 2222 2220"],
             "server at": [f"10.20.30.{n}." for n in range(5)]}
    texts = [f"please {phrase} {value}" for phrase, values in known.items() for value in values]
    new = [f"please {phrase} EMP-20391." for phrase in known] + ["please order EMP-20391."]
    rows = {r.doc.doc_id: r for r in find_personal_data(docs(spark, texts + new), ["doc_id"]).collect()}
    found = [[(s.kind, text[s.start:s.end]) for s in rows[len(texts) + i].spans] for i, text in enumerate(new)]
    assert found == [[(4, "EMP-20391")]] * 4 + [[]]


def test_found_identifiers_support_phrases_without_known_data(spark):
    seen = [("secret", f"key{n}", True) for n in range(81)] + [("secret", f"id{n}", False) for n in range(9)]
    seen += [("for client", f"id{n}", False) for n in range(10)] + [("order", f"no{n}", False) for n in range(9)] + [("order", "id1", False)]
    seen += [("rare", f"id{n}", False) for n in range(4)]
    phrases = telling_phrases(spark.createDataFrame(seen, "phrase string, value string, seed boolean"))
    assert sorted(r.phrase for r in phrases.collect()) == ["for client", "secret"]


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    item = " ".join(words(50, 30))
    texts = [" ".join(words(s, 90)) for s in range(40)]
    texts += [texts[0], texts[1] + " " + item, texts[2].replace(" ", "### "), texts[3] + " x@example.org"]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} >= set(range(40)) - {3}
    assert not {r.doc_id for r in packed.select("doc_id").collect()} & {40, 41, 42}


def test_one_copy_stays_whatever_its_id(spark):
    texts = [" ".join(words(s, 60)) for s in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (3, texts[3])]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
