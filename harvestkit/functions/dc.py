"""Field selection over XML elements: one value by language, all values, a tag map.

These are the field helpers of the harvest, written as Column builders over an
array of element structs (``functions.xml.ELEMENT_TYPE``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestkit.functions.oai import namespace_uri


def _matching(elements: Column, name: str, ns: str | None) -> Column:
    if ns is None:
        return F.filter(elements, lambda e: e["name"] == name)
    uri = namespace_uri(ns)
    return F.filter(elements, lambda e: (e["name"] == name) & (e["ns"] == uri))


def single_value(elements: Column, name: str, language: str | None = None, ns: str | None = None) -> Column:
    """One text for a field; never null.

    No element gives ''. A lone element gives its text whatever its language. With
    several, the text of the last one whose own ``xml:lang`` equals ``language``
    exactly, '' if there is none, if it is empty, or if no language was asked for.
    """
    matches = _matching(elements, name, ns)
    if language is None:
        several = F.lit("")
    else:
        tagged = F.filter(matches, lambda e: e["lang"] == language)
        several = F.coalesce(F.try_element_at(tagged, F.lit(-1))["text"], F.lit(""))
    return (F.when(F.size(matches) == 0, F.lit(""))
            .when(F.size(matches) == 1, F.coalesce(F.get(matches, 0)["text"], F.lit("")))
            .otherwise(several))


def multi_values(elements: Column, name: str, language: str | None = None,
                 item_name: str | None = None, ns: str | None = None) -> Column:
    """Non-empty texts of a field in document order, duplicates kept.

    With ``language``, elements tagged with exactly that language and untagged ones
    are kept. With ``item_name``, each value is wrapped as a struct field of that name.
    """
    matches = _matching(elements, name, ns)
    if language is None:
        kept = F.filter(matches, lambda e: e["text"].isNotNull() & (e["text"] != ""))
    else:
        kept = F.filter(matches, lambda e: e["text"].isNotNull() & (e["text"] != "")
                        & (e["lang"].isNull() | (e["lang"] == language)))
    if item_name:
        return F.transform(kept, lambda e: F.struct(e["text"].alias(item_name)))
    return F.transform(kept, lambda e: e["text"])


def texts(elements: Column, name: str, ns: str | None = None) -> Column:
    """Non-empty texts of a field in document order (``multi_values`` without language)."""
    return multi_values(elements, name, None, None, ns)


def first_text(elements: Column, name: str, ns: str | None = None) -> Column:
    """First non-empty text of a field, or null."""
    return F.get(texts(elements, name, ns), 0)


def field_map(elements: Column, strip_ns: bool = True) -> Column:
    """Map from tag to the texts of its elements in document order.

    Nulls are kept for elements without text. With ``strip_ns`` the key is the local
    name, so elements of different namespaces share a key; otherwise ``{uri}local``.
    """
    def key(e: Column) -> Column:
        if strip_ns:
            return e["name"]
        return F.when(e["ns"] == "", e["name"]).otherwise(F.concat(F.lit("{"), e["ns"], F.lit("}"), e["name"]))

    tags = F.array_distinct(F.transform(elements, key))
    return F.map_from_arrays(
        tags,
        F.transform(tags, lambda t: F.transform(F.filter(elements, lambda e: key(e) == t), lambda e: e["text"])),
    )


def select_paths(elements: Column, paths: Sequence[str], ns: str) -> Column:
    """The elements that each path selects, path by path, each in document order.

    A path names elements from the outside in, such as ``abstract//p``: ``/`` leads to
    children and ``//`` to elements at any depth. It may start anywhere in the document.
    Names are those of namespace ``ns``; ``*`` is any element. ``elements`` must hold the
    whole document. An element that two paths select comes twice.
    """
    uri = namespace_uri(ns)

    def named(e: Column, name: str) -> Column:
        return F.lit(True) if name == "*" else (e["name"] == name) & (e["ns"] == uri)

    def inside(e: Column, outer: Column, deep: bool) -> Column:
        return (e["pos"] > outer["pos"]) & (e["pos"] <= outer["last"]) if deep else e["parent"] == outer["pos"]

    def within(outers: Column, name: str, deep: bool) -> Column:
        return F.filter(elements, lambda e: named(e, name) & F.exists(outers, lambda outer: inside(e, outer, deep)))

    def select(path: str) -> Column:
        first, *steps = re.split("(//?)", path)
        found = F.filter(elements, lambda e: named(e, first))
        for link, name in zip(steps[::2], steps[1::2]):
            found = within(found, name, link == "//")
        return found

    return F.concat(*[select(path) for path in paths])

