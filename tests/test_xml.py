"""XML shredding: text, language and namespace rules, and broken input."""

from __future__ import annotations

from harvestkit.functions.xml import shred_document, shred_xml

DC = "http://purl.org/dc/elements/1.1/"


def elements(body):
    rows, error = shred_document(body)
    assert error is None, error
    return [dict(zip(["pos", "parent", "depth", "last", "ns", "name", "lang", "text", "attrs"], r)) for r in rows]


def test_text_before_first_child_untrimmed():
    els = elements("<t>a<i>b</i>c</t>")
    assert els[0]["text"] == "a"
    assert els[1]["text"] == "b"
    assert elements("<t> 007 </t>")[0]["text"] == " 007 "


def test_whitespace_only_text_null_with_children_kept_in_leaf():
    els = elements("<r>  <a>  </a><b/></r>")
    assert els[0]["text"] is None
    assert els[1]["text"] == "  "
    assert els[2]["text"] is None


def test_namespace_language_and_nesting():
    body = ('<r xmlns:x="%s"><x:title xml:lang="es">A</x:title><title>B</title></r>' % DC)
    els = elements(body)
    assert [(e["ns"], e["name"], e["lang"]) for e in els] == [("", "r", None), (DC, "title", "es"), ("", "title", None)]
    assert els[0]["last"] == 2 and els[1]["parent"] == 0 and els[1]["depth"] == 1


def test_language_is_not_inherited():
    els = elements('<r xml:lang="es"><t>A</t></r>')
    assert els[0]["lang"] == "es" and els[1]["lang"] is None


def test_bare_ampersand_is_text_and_entities_decode():
    assert elements("<t>x & y</t>")[0]["text"] == "x & y"
    assert elements("<t>a &amp; b &lt; &#233;</t>")[0]["text"] == "a & b < é"


def test_comments_are_ignored():
    assert elements("<t>a<!-- note -->b<c/></t>")[0]["text"] == "ab"


def test_rejections():
    assert shred_document("<t>cut")[1].startswith("malformed")
    assert shred_document('<!DOCTYPE t [<!ENTITY e "boom">]><t>&e;</t>')[1] == "entity declaration"
    assert shred_document("") [1].startswith("malformed")
    assert shred_document(None) == (None, None)


def test_attributes_keep_local_names():
    els = elements('<h status="deleted" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xsi:type="k"/>')
    assert els[0]["attrs"]["status"] == "deleted"
    assert els[0]["attrs"]["{http://www.w3.org/2001/XMLSchema-instance}type"] == "k"


def test_spark_shredding_matches_the_document_parser(spark):
    # Made-up bodies, including broken ones.
    bodies = ["<a><b>1</b><b/><c x='1'>t</c></a>", "<a>x & y</a>", "<a><b>cut", None,
              '<r xmlns:d="%s"><d:title xml:lang="en">T</d:title></r>' % DC]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    got = {r.id: r for r in shred_xml(df).collect()}
    for i, body in enumerate(bodies):
        rows, error = shred_document(body)
        assert got[i].xml_error == error
        if rows is None:
            assert got[i].elements is None
        else:
            assert [tuple(e)[:8] for e in got[i].elements] == [tuple(r[:8]) for r in rows]


def test_ampersands_in_cdata_stay_as_they_are():
    found = elements("<a>x & y<b><![CDATA[R & D &amp; more]]></b></a>")
    assert [e["text"] for e in found] == ["x & y", "R & D &amp; more"]
