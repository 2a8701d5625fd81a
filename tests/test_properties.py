"""Properties: render-then-shred round trips, prefix renaming, pruning, plan shape."""

from __future__ import annotations

import json
from xml.sax.saxutils import escape, quoteattr

from hypothesis import given, settings
from hypothesis import strategies as st

from harvestkit.functions.xml import shred_document

NAMESPACES = ["", "http://purl.org/dc/elements/1.1/", "urn:example:other"]
names = st.sampled_from(["a", "title", "creator", "b-c", "d_e"])
texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=8))
langs = st.one_of(st.none(), st.sampled_from(["es", "en", "es-ES", "ES"]))


@st.composite
def trees(draw, depth=0):
    children = draw(st.lists(trees(depth + 1), max_size=3)) if depth < 3 else []
    return (draw(st.sampled_from(NAMESPACES)), draw(names), draw(langs), draw(texts), children)


def render(node, prefixes):
    ns, name, lang, text, children = node
    tag = f"{prefixes[ns]}:{name}" if ns else name
    attrs = "".join(f" xmlns:{p}={quoteattr(u)}" for u, p in prefixes.items() if u) if prefixes.get("__root__") else ""
    lang_attr = f" xml:lang={quoteattr(lang)}" if lang else ""
    body = escape(text or "") + "".join(render(c, {k: v for k, v in prefixes.items() if k != "__root__"}) for c in children)
    return f"<{tag}{attrs}{lang_attr}>{body}</{tag}>"


def expected(node, out, parent=-1, depth=0):
    ns, name, lang, text, children = node
    pos = len(out)
    value = text or None
    if children and value is not None and not value.strip(" \t\r\n"):
        value = None
    out.append((pos, parent, depth, ns, name, lang, value))
    for c in children:
        expected(c, out, pos, depth + 1)
    return out


@settings(max_examples=150, deadline=None)
@given(trees(), st.sampled_from([("d", "o"), ("dc", "x"), ("p1", "p2")]))
def test_shred_round_trip_and_prefix_renaming(tree, prefix_names):
    prefixes = {"": "", NAMESPACES[1]: prefix_names[0], NAMESPACES[2]: prefix_names[1], "__root__": True}
    xml = render(tree, prefixes)
    rows, error = shred_document(xml)
    assert error is None
    got = [(r[0], r[1], r[2], r[4], r[5], r[6], r[7]) for r in rows]
    want = expected(tree, [])
    # Text may be normalised by the XML parser only in line endings.
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert [g[6] for g in got] == [None if w[6] is None else w[6].replace("\r\n", "\n").replace("\r", "\n") for w in want]
    renamed = render(tree, {"": "", NAMESPACES[1]: "zz", NAMESPACES[2]: "yy", "__root__": True})
    assert [r[:8] for r in shred_document(renamed)[0]] == [r[:8] for r in rows]


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(), st.text(max_size=4)),
    lambda children: st.one_of(st.lists(children, max_size=3), st.dictionaries(st.text(max_size=3), children, max_size=3)),
    max_leaves=20)


def has_null_members(v):
    if isinstance(v, dict):
        return any(x is None or has_null_members(x) for x in v.values())
    if isinstance(v, list):
        return any(has_null_members(x) for x in v)
    return False


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    import os
    from harvestkit.operators import records
    from harvestkit.sources.tables import table
    base = table(spark, os.path.join(data_dir, "sf0.001"), "oai_records")
    one = sorted(tuple(r) for r in records.latest_record_versions(base.repartition(1)).collect())
    many = sorted(tuple(r) for r in records.latest_record_versions(base.union(base).repartition(7, "rec_id")).collect())
    assert one == many and one


def test_one_per_key_with_a_hot_key(spark):
    from harvestkit.sources.tables import one_per_key
    rows = [(0, "hot body")] * 3000 + [(i, f"body {i}") for i in range(1, 6001)] + [(5, "body 5")] * 3
    df = spark.createDataFrame(rows, "rec_id long, body string").repartition(40)
    out = one_per_key(df, ["rec_id"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted({(r[0], r[1]) for r in rows})


def test_rows_without_copies_are_not_shuffled(spark, tmp_path):
    from harvestkit.sources.tables import without_copies
    rows = [(n, f"body {n}") for n in range(50)]

    def stored(name, rows):
        spark.createDataFrame(rows, "rec_id long, body string").repartition(7).write.parquet(str(tmp_path / name))
        return without_copies(spark.read.parquet(str(tmp_path / name)), ["rec_id"])

    single, mixed = stored("single", rows), stored("mixed", rows + rows[:5] * 9 + [(None, "no id")] * 3)
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, single.collect())) == rows
    assert sorted(map(repr, map(tuple, mixed.collect()))) == sorted(map(repr, [*rows, (None, "no id")]))
    # Bodies with copies are read once too, and none of them is shuffled.
    plan = mixed.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("body:string") == 1 and "Exchange hashpartitioning" not in plan
    unstored = without_copies(spark.createDataFrame(rows + rows[:3], "rec_id long, body string"), ["rec_id"])
    assert sorted(map(tuple, unstored.collect())) == rows
