"""Duplicate detection, subject statistics, creator components and sampling,
each checked against a brute-force computation over made-up records."""

from __future__ import annotations

import itertools
import random

import pytest

from builders import RECORD_COLUMNS, at, get_record
from harvestkit.functions.text import normalise_label_text
from harvestkit.operators import analytics as A

WORDS = ["agua", "suelo", "clima", "bosque", "río", "costa", "ciudad", "campo", "energía", "salud"]
PEOPLE = [f"Autor{i}, N." for i in range(12)]


def _items(seed=7, n=60):
    rng = random.Random(seed)
    items = []
    for i in range(n):
        repo = 100 + (i % 3) * 100 if i % 5 else 100
        title = " ".join(rng.sample(WORDS, rng.randint(3, 6)))
        if i % 11 == 0 and items:
            title = items[-1]["title"] + (" nuevo" if i % 2 else "")
        creators = rng.sample(PEOPLE, rng.randint(1, 3))
        subjects = rng.sample(WORDS[:6], rng.randint(0, 4)) + (["  AGUA "] if i % 4 == 0 else [])
        ids = [f"https://r{repo}.example.org/handle/1/{i}"]
        if i % 7 == 0:
            ids.append(f"https://doi.org/10.1234/X{i % 3}")
        items.append(dict(repo=repo, ident=f"oai:r{repo}:{i}", title=title, creators=creators, subjects=subjects,
                          ids=ids, deleted=(i % 13 == 12)))
    return items


ITEMS = _items()


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for n, it in enumerate(ITEMS):
        fields = [("title", it["title"])] + [("creator", c) for c in it["creators"]] + \
                 [("subject", s) for s in it["subjects"]] + [("identifier", v) for v in it["ids"]]
        rows.append((n + 1, 1, it["repo"], it["ident"], "oai_dc", 200,
                     get_record(it["ident"], "2020-01-01", fields, deleted=it["deleted"]), None, at(n)))
    return spark.createDataFrame(rows, RECORD_COLUMNS)


def live():
    return [it for it in ITEMS if not it["deleted"]]


def test_top_subjects_and_cooccurrence(records):
    counts = {}
    pairs = {}
    for it in live():
        subs = sorted({normalise_label_text(s) for s in it["subjects"]} - {""})
        for s in subs:
            counts[(it["repo"], s)] = counts.get((it["repo"], s), 0) + 1
        for a, b in itertools.combinations(subs, 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    expected = []
    for repo in sorted({r for r, _ in counts}):
        ranked = sorted(((-c, s) for (r, s), c in counts.items() if r == repo))[:10]
        expected += [(repo, i + 1, s, -c) for i, (c, s) in enumerate(ranked)]
    got = sorted(tuple(r) for r in A.top_subjects_per_repository(records).collect())
    assert got == sorted(expected)
    got_pairs = {(r.subject_a, r.subject_b): r.n_items for r in A.subject_cooccurrence(records).collect()}
    assert got_pairs == {k: v for k, v in pairs.items() if v >= 5}


def test_near_duplicate_titles_match_all_pairs(records):
    sets = {(it["repo"], it["ident"]): set(normalise_label_text(it["title"]).split(" ")) for it in live()}
    expected = set()
    for (ka, a), (kb, b) in itertools.combinations(sorted(sets.items()), 2):
        if ka[0] != kb[0] and len(a) >= 3 and len(b) >= 3 and len(a & b) / len(a | b) >= 0.9:
            expected.add((*ka, *kb))
    got = {(r.repo_a, r.identifier_a, r.repo_b, r.identifier_b) for r in A.near_duplicate_titles(records).collect()}
    assert got == expected and expected


def test_close_word_sets_are_found_without_comparing_those_that_share_rare_words(spark):
    # Titles made up for the test: each starts with two words that are rarer than its others.
    rng, usual = random.Random(7), [f"word{n:02}" for n in range(60)]
    sets = [{"informe", "anual", *rng.sample(usual, rng.randint(7, 38))} for _ in range(300)]
    sets += [s - set(rng.sample(sorted(s), n)) for s in sets[:60] for n in (1, 2, 3)]
    sets = sorted({tuple(sorted(s)) for s in sets})
    table = spark.createDataFrame([(str(n), list(s)) for n, s in enumerate(sets)], "sig string, words array<string>")
    for threshold in (0.9, 0.8):
        close = {tuple(sorted((str(i), str(j)))) for (i, a), (j, b) in itertools.combinations([(i, set(s)) for i, s in enumerate(sets)], 2)
                 if len(a & b) / len(a | b) >= threshold}
        found = {(r.sig_a, r.sig_b) for r in A.close_candidates(table, threshold).collect()}
        assert close and close <= found
        assert len(found) < 3 * len(close)


def test_doi_and_title_duplicates(records):
    by_doi = {}
    for it in live():
        for v in it["ids"]:
            if "doi.org" in v:
                by_doi.setdefault(v.split("doi.org/")[1].lower(), set()).add(f"{it['repo']}:{it['ident']}")
    got = {r.doi: r.items for r in A.doi_duplicates(records).collect()}
    assert got == {d: sorted(s) for d, s in by_doi.items() if len(s) >= 2}
    by_key = {}
    for it in live():
        key = (normalise_label_text(it["title"]), normalise_label_text(it["creators"][0]))
        by_key.setdefault(key, set()).add((it["repo"], it["ident"]))
    expected = {k: sorted(f"{r}:{i}" for r, i in v) for k, v in by_key.items() if len({r for r, _ in v}) >= 2}
    got = {(r.title, r.creator): r.items for r in A.cross_repository_duplicates(records).collect()}
    assert got == expected


def test_components_match_union_find(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for it in live():
        names = [normalise_label_text(c) for c in it["creators"]]
        for n in names:
            find(n)
        for n in names[1:]:
            parent[find(n)] = find(names[0])
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.name: (r.component, r.size) for r in A.creator_coauthor_components(records).collect()}
    assert got == expected


def test_sample_is_bounded_stable_and_current(records):
    first = sorted(tuple(r) for r in A.stratified_record_sample(records, per_group=5).collect())
    again = sorted(tuple(r) for r in A.stratified_record_sample(records, per_group=5).collect())
    assert first == again
    per_repo = {}
    for repo, ident, _ in first:
        per_repo.setdefault(repo, set()).add(ident)
    current = {}
    for it in live():
        current.setdefault(it["repo"], set()).add(it["ident"])
    for repo, ids in current.items():
        assert len(per_repo[repo]) == min(5, len(ids)) and per_repo[repo] <= ids


def test_distinct_creator_estimate(records):
    exact = {}
    for it in ITEMS:
        if not it["deleted"]:
            exact.setdefault(it["repo"], set()).update(normalise_label_text(c) for c in it["creators"])
    got = {r.repo_id: r.n_creators for r in A.approx_distinct_creators(records).collect()}
    for repo, names in exact.items():
        assert abs(got[repo] - len(names)) <= 0.05 * len(names)


def test_name_keys_ignore_accents_case_and_order():
    assert A.name_key_text("García López, Juan") == A.name_key_text("JUAN GARCIA LOPEZ")
    assert A.name_key_text("  ") is None


def test_components_on_long_chains_and_sparse_graphs(spark):
    rng = random.Random(3)
    # Made-up node names: a 200-node chain plus a sparse random graph.
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(200)][::-1]
    edges += [(f"m{rng.randint(0, 300):03d}", f"m{rng.randint(0, 300):03d}") for _ in range(200)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in parent}
    got = {r.node: r.label for r in A.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == expected


def test_name_clusters_join_initials_to_a_unique_full_name(spark):
    # Made-up personal names.
    names = ["García López, Juan", "JUAN GARCIA LOPEZ", "García López, J.", "Ruiz, Ana", "Ruiz, Alba", "Ruiz, A."]
    body = get_record("oai:n:1", "2020-01-01", [("creator", n) for n in names])
    df = spark.createDataFrame([(1, 1, 100, "oai:n:1", "oai_dc", 200, body, None, at(1))], RECORD_COLUMNS)
    got = {r.name: r.cluster for r in A.author_name_clustering(df).collect()}
    assert got["García López, Juan"] == got["JUAN GARCIA LOPEZ"] == got["García López, J."]
    assert got["Ruiz, A."] not in (got["Ruiz, Ana"], got["Ruiz, Alba"])
