"""Field selection by language, value lists and tag maps over element arrays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestkit.functions import dc as dcf
from harvestkit.functions.xml import shred_xml

DC = "http://purl.org/dc/elements/1.1/"

# (elements as lang:text, language) -> (single value, multi values); '∅' is an element without text.
CASES = [
    ([], "es", "", []),
    (["en:A"], "es", "A", []),
    (["es:∅"], "es", "", []),
    (["es:A", "en:B"], None, "", ["A", "B"]),
    (["es:A", "en:B", "es:C"], "es", "C", ["A", "C"]),
    (["es:A", "es:∅"], "es", "", ["A"]),
    ([":A", "en:B"], "es", "", ["A"]),
    (["es-ES:A", "ES:B"], "es", "", []),
    ([":A", ":A"], None, "", ["A", "A"]),
]


def _body(spec):
    parts = []
    for item in spec:
        lang, text = item.split(":", 1)
        attr = f' xml:lang="{lang}"' if lang else ""
        parts.append(f"<d:title{attr}/>" if text == "∅" else f"<d:title{attr}>{text}</d:title>")
    return f'<r xmlns:d="{DC}">' + "".join(parts) + "</r>"


@pytest.fixture(scope="module")
def shredded(spark):
    rows = [(i, _body(c[0])) for i, c in enumerate(CASES)]
    return {r.id: r for r in shred_xml(spark.createDataFrame(rows, "id int, body string")).select(
        "id",
        *[dcf.single_value(F.col("elements"), "title", lang, "dc").alias(f"s_{lang}") for lang in ("es", None)],
        *[dcf.multi_values(F.col("elements"), "title", lang, None, "dc").alias(f"m_{lang}") for lang in ("es", None)],
        dcf.multi_values(F.col("elements"), "title", "es", "name", "dc").alias("wrapped"),
    ).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_single_and_multi_values(shredded, case):
    _, lang, single, multi = CASES[case]
    row = shredded[case]
    assert row[f"s_{lang}"] == single
    assert row[f"m_{lang}"] == multi


def test_wrapped_values(shredded):
    assert [w.name for w in shredded[4].wrapped] == ["A", "C"]


def test_namespace_aliases_and_uris_match_alike(spark):
    df = shred_xml(spark.createDataFrame([(1, _body([":A"]))], "id int, body string"))
    row = df.select(dcf.texts(F.col("elements"), "title", "dc").alias("a"),
                    dcf.texts(F.col("elements"), "title", DC).alias("b"),
                    dcf.texts(F.col("elements"), "title", "oai").alias("c")).first()
    assert row.a == row.b == ["A"] and row.c == []


def test_field_map_keeps_nulls_and_order(spark):
    df = shred_xml(spark.createDataFrame([(1, "<r><a>1</a><b/><a>2</a></r>")], "id int, body string"))
    els = F.slice(F.col("elements"), 2, 100)
    fm = df.select(dcf.field_map(els).alias("m")).first().m
    assert fm == {"a": ["1", "2"], "b": [None]}


def test_field_map_merges_namespaces_when_stripped(spark):
    body = f'<r xmlns:d="{DC}" xmlns:o="urn:other"><d:title>T</d:title><o:title>U</o:title></r>'
    df = shred_xml(spark.createDataFrame([(1, body)], "id int, body string"))
    els = F.slice(F.col("elements"), 2, 100)
    row = df.select(dcf.field_map(els, True).alias("s"), dcf.field_map(els, False).alias("q")).first()
    assert row.s == {"title": ["T", "U"]}
    assert row.q == {f"{{{DC}}}title": ["T"], "{urn:other}title": ["U"]}


def test_paths_select_by_place_and_keep_doubles(spark):
    nlm = "http://dtd.nlm.nih.gov/publishing/2.3"
    body = (f'<n:a xmlns:n="{nlm}" xmlns:o="urn:other"><n:name><n:x>no</n:x></n:name><n:contrib><n:name><n:x>1</n:x><o:y/></n:name>'
            f'</n:contrib><n:abstract>t<n:p>2<n:i> 3 </n:i></n:p></n:abstract><o:abstract><n:p>no</n:p></o:abstract></n:a>')
    df = shred_xml(spark.createDataFrame([(1, body), (2, "<a/>")], "id int, body string"))
    chosen = df.select("id", dcf.select_paths(F.col("elements"), ["contrib/name/*", "abstract//*", "abstract/p"], "nlm").alias("c"))
    got = {r.id: r.m for r in chosen.select("id", dcf.field_map(F.col("c"), False).alias("m")).collect()}
    assert got == {1: {f"{{{nlm}}}x": ["1"], "{urn:other}y": [None], f"{{{nlm}}}p": ["2", "2"], f"{{{nlm}}}i": [" 3 "]}, 2: {}}
