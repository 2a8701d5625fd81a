"""Namespace-aware XML shredding of a string column, in Arrow batches.

Spark's own XML functions match literal prefixes, trim text and fail on broken input,
so harvested XML is shredded by one Python step per batch (``mapInArrow``) into an
array of element structs. Everything downstream is built-in expressions over that
array, so the body is parsed exactly once per row.

Each element carries its nested-set position: ``pos`` (document order from 0),
``parent`` (-1 for the root), ``depth`` and ``last`` (the position of its last
descendant). "Descendant of element m" is ``m.pos < e.pos <= m.last``.
"""

from __future__ import annotations

import re
import xml.parsers.expat as expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

XML_NS = "http://www.w3.org/XML/1998/namespace"
_LANG_KEY = XML_NS + " lang"

# A bare '&' that does not start an entity or character reference is read as text.
# A bare ampersand, or a CDATA section, in which ampersands are text already.
_BARE_AMP = re.compile(r"<!\[CDATA\[.*?\]\]>|&(?!(?:[A-Za-z_:][A-Za-z0-9_.:\-]*|#[0-9]+|#x[0-9A-Fa-f]+);)", re.DOTALL)
_XML_SPACE = " \t\r\n"
# Rows shredded and emitted together.
OUTPUT_ROWS = 256

ELEMENT_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("parent", T.IntegerType(), False),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("last", T.IntegerType(), False),
    T.StructField("ns", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("lang", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType(), False), False),
])
ELEMENTS_TYPE = T.ArrayType(ELEMENT_TYPE, False)

_ARROW_ELEMENT = pa.struct([
    pa.field("pos", pa.int32(), False),
    pa.field("parent", pa.int32(), False),
    pa.field("depth", pa.int32(), False),
    pa.field("last", pa.int32(), False),
    pa.field("ns", pa.string(), False),
    pa.field("name", pa.string(), False),
    pa.field("lang", pa.string()),
    pa.field("text", pa.string()),
    pa.field("attrs", pa.map_(pa.string(), pa.string()), False),
])


class _Rejected(Exception):
    pass


def _split(qname: str) -> tuple[str, str]:
    ns, sep, local = qname.rpartition(" ")
    return (ns, local) if sep else ("", qname)


def shred_document(body: str | None):
    """Parse one document. Returns ``(elements, error)``; exactly one is not None
    unless ``body`` is None. ``elements`` is a list of tuples in ELEMENT_TYPE order."""
    if body is None:
        return None, None
    text = _BARE_AMP.sub(lambda m: "&amp;" if m[0] == "&" else m[0], body)
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    rows: list[list] = []
    chunks: list[list[str] | None] = []
    has_child: list[bool] = []
    stack: list[int] = []

    def start(qname, attrs):
        pos = len(rows)
        parent = stack[-1] if stack else -1
        if stack:
            has_child[parent] = True
        ns, local = _split(qname)
        lang = attrs.get(_LANG_KEY)
        plain = {}
        for key, value in attrs.items():
            if key == _LANG_KEY:
                continue
            a_ns, a_local = _split(key)
            plain[a_local if not a_ns else "{%s}%s" % (a_ns, a_local)] = value
        rows.append([pos, parent, len(stack), pos, ns, local, lang, None, plain])
        chunks.append(None)
        has_child.append(False)
        stack.append(pos)

    def end(_qname):
        pos = stack.pop()
        rows[pos][3] = len(rows) - 1

    def chars(data):
        if stack:
            top = stack[-1]
            if not has_child[top]:
                bucket = chunks[top]
                if bucket is None:
                    chunks[top] = [data]
                else:
                    bucket.append(data)

    def reject_entity(*_args):
        raise _Rejected("entity declaration")

    def reject_skipped(name, _is_pe):
        raise _Rejected("undeclared entity " + name)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.EntityDeclHandler = reject_entity
    parser.SkippedEntityHandler = reject_skipped
    try:
        parser.Parse(text, True)
    except _Rejected as exc:
        return None, str(exc)
    except expat.ExpatError as exc:
        return None, "malformed: " + expat.ErrorString(exc.code)
    if not rows:
        return None, "malformed: no element found"
    for pos, row in enumerate(rows):
        bucket = chunks[pos]
        if bucket is None:
            continue
        value = "".join(bucket)
        if has_child[pos] and not value.strip(_XML_SPACE):
            continue
        row[7] = value if value else None
    return rows, None


def _shred_column(bodies: pa.Array) -> tuple[pa.Array, pa.Array]:
    offsets = [0]
    valid = []
    cols: list[list] = [[] for _ in range(8)]
    map_offsets = [0]
    map_keys: list[str] = []
    map_values: list[str] = []
    errors = []
    for body in bodies.to_pylist():
        rows, error = shred_document(body)
        errors.append(error)
        if rows is None:
            valid.append(False)
            offsets.append(offsets[-1])
            continue
        valid.append(True)
        for row in rows:
            for i in range(8):
                cols[i].append(row[i])
            attrs = row[8]
            if attrs:
                map_keys.extend(attrs.keys())
                map_values.extend(attrs.values())
            map_offsets.append(len(map_keys))
        offsets.append(offsets[-1] + len(rows))
    attrs_arr = pa.MapArray.from_arrays(pa.array(map_offsets, pa.int32()),
                                        pa.array(map_keys, pa.string()),
                                        pa.array(map_values, pa.string()))
    fields = [pa.array(cols[i], pa.int32()) for i in range(4)]
    fields += [pa.array(cols[i], pa.string()) for i in range(4, 8)]
    struct = pa.StructArray.from_arrays(fields + [attrs_arr], fields=list(_ARROW_ELEMENT))
    mask = pa.array([not v for v in valid], pa.bool_())
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct, mask=mask)
    return lists, pa.array(errors, pa.string())


def shred_xml(df: DataFrame, body_col: str = "body", keep_body: bool = False,
              elements_col: str = "elements", error_col: str = "xml_error") -> DataFrame:
    """Add ``elements`` (array of element structs, null when the body is null or
    rejected) and ``xml_error`` (the rejection reason) to every row of ``df``.

    Runs once per row as a ``mapInArrow`` stage; filters and projections placed
    before it reach the Parquet scan. ``body_col`` is dropped unless ``keep_body``.
    """
    out_fields = [f for f in df.schema.fields if keep_body or f.name != body_col]
    schema = T.StructType(out_fields + [
        T.StructField(elements_col, ELEMENTS_TYPE, True),
        T.StructField(error_col, T.StringType(), True),
    ])
    keep_names = [f.name for f in out_fields]

    def run(batches):
        for batch in batches:
            # Shredded output is several times the size of its input: emit it in
            # slices so a worker holds one slice of elements at a time, whatever the
            # session's Arrow batch size.
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                lists, errors = _shred_column(part.column(body_col))
                arrays = [part.column(name) for name in keep_names]
                yield pa.RecordBatch.from_arrays(arrays + [lists, errors],
                                                 names=keep_names + [elements_col, error_col])

    return df.mapInArrow(run, schema)
