"""Column builders over shredded OAI-PMH documents (see ``functions.xml``).

All of them are built-in higher-order expressions over the ``elements`` array, so
they run in the JVM after the one Python parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace URIs of OAI-PMH 2.0, its identifier description, Dublin Core 1.1,
# XML Schema instances, the xml: prefix, NLM journal publishing 2.3 and MODS 3.
NAMESPACES = {
    "oai": "http://www.openarchives.org/OAI/2.0/",
    "oai-identifier": "http://www.openarchives.org/OAI/2.0/oai-identifier",
    "dc": "http://purl.org/dc/elements/1.1/",
    "xsi": "http://www.w3.org/2001/XMLSchema-instance",
    "xml": "http://www.w3.org/XML/1998/namespace",
    "nlm": "http://dtd.nlm.nih.gov/publishing/2.3",
    "mods": "http://www.loc.gov/mods/v3",
}
OAI_NS = NAMESPACES["oai"]
OAI_ID_NS = NAMESPACES["oai-identifier"]
DC_NS = NAMESPACES["dc"]
OAI_DC_NS = "http://www.openarchives.org/OAI/2.0/oai_dc/"

# The fifteen Dublin Core elements and the list column each one fills.
DC_ELEMENTS = (
    ("title", "titles"), ("creator", "creators"), ("subject", "subjects"),
    ("description", "descriptions"), ("publisher", "publishers"),
    ("contributor", "contributors"), ("date", "dates"), ("type", "types"),
    ("format", "formats"), ("identifier", "identifiers"), ("source", "sources"),
    ("language", "languages"), ("relation", "relations"), ("coverage", "coverages"),
    ("rights", "rights"),
)


def namespace_uri(alias_or_uri: str) -> str:
    """Accept a namespace URI or one of the short aliases of ``NAMESPACES``."""
    return NAMESPACES.get(alias_or_uri, alias_or_uri)


def _els(elements: Column | str) -> Column:
    return F.col(elements) if isinstance(elements, str) else elements


def first_where(elements: Column | str, pred) -> Column:
    """First element satisfying ``pred`` (a lambda over one element), or null."""
    return F.get(F.filter(_els(elements), pred), 0)


def parent_of(elements: Column | str, e: Column) -> Column:
    return F.get(_els(elements), e["parent"])


def subtree(elements: Column | str, ancestor: Column) -> Column:
    """Descendants of ``ancestor`` in document order (a slice: elements are indexed by pos)."""
    return F.slice(_els(elements), ancestor["pos"] + 2, ancestor["last"] - ancestor["pos"])


def children(elements: Column | str, parent: Column, ns: str, name: str) -> Column:
    """Children of element ``parent`` with the given namespace and local name."""
    return F.filter(subtree(elements, parent),
                    lambda e: (e["parent"] == parent["pos"]) & (e["ns"] == ns) & (e["name"] == name))


def child_text(elements: Column | str, parent: Column, ns: str, name: str) -> Column:
    """Text of the first such child (null when absent or empty)."""
    return F.get(children(elements, parent, ns, name), 0)["text"]


def descendants(elements: Column | str, ancestor: Column) -> Column:
    return subtree(elements, ancestor)


def attr(element: Column, name: str) -> Column:
    return F.try_element_at(element["attrs"], F.lit(name))


def root(elements: Column | str) -> Column:
    return F.get(_els(elements), 0)


def is_oai_root(elements: Column | str) -> Column:
    r = root(elements)
    return F.coalesce((r["ns"] == OAI_NS) & (r["name"] == "OAI-PMH"), F.lit(False))


def oai_error(elements: Column | str) -> Column:
    """The protocol ``error`` element (a child of the OAI-PMH root), or null."""
    return first_where(elements, lambda e: (e["ns"] == OAI_NS) & (e["name"] == "error") & (e["parent"] == 0))


def verb_element(elements: Column | str, verb: str | Column) -> Column:
    """The verb container (``Identify``, ``ListSets``...) under the root, or null."""
    return first_where(elements, lambda e: (e["ns"] == OAI_NS) & (e["name"] == verb) & (e["parent"] == 0))


def record_header(elements: Column | str) -> Column:
    """The ``header`` of the GetRecord record, or null."""
    els = _els(elements)
    return first_where(els, lambda e: (e["ns"] == OAI_NS) & (e["name"] == "header") & (e["depth"] == 3)
                       & (parent_of(els, e)["name"] == "record")
                       & (F.get(els, parent_of(els, e)["parent"])["name"] == "GetRecord"))


def record_metadata(elements: Column | str) -> Column:
    """The ``metadata`` element of the GetRecord record, or null."""
    els = _els(elements)
    return first_where(els, lambda e: (e["ns"] == OAI_NS) & (e["name"] == "metadata") & (e["depth"] == 3)
                       & (parent_of(els, e)["name"] == "record"))


def headers_of(elements: Column | str, container: Column) -> Column:
    """``header`` children of a list container (``ListIdentifiers``)."""
    return children(elements, container, OAI_NS, "header")


def header_struct(elements: Column | str, header: Column) -> Column:
    """identifier, datestamp, set_specs and deleted of one header element."""
    els = _els(elements)
    return F.struct(
        child_text(els, header, OAI_NS, "identifier").alias("identifier"),
        child_text(els, header, OAI_NS, "datestamp").alias("datestamp"),
        F.transform(children(els, header, OAI_NS, "setSpec"), lambda s: s["text"]).alias("set_specs"),
        F.coalesce(attr(header, "status") == "deleted", F.lit(False)).alias("deleted"),
    )


def dc_elements(elements: Column | str, metadata: Column) -> Column:
    """Dublin Core elements (any prefix) under the record's metadata, in document order."""
    return F.filter(subtree(elements, metadata), lambda e: e["ns"] == DC_NS)
