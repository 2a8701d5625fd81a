"""Builders of made-up OAI-PMH captures for tests (all hosts and texts are invented)."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape

OAI = "http://www.openarchives.org/OAI/2.0/"
DC = "http://purl.org/dc/elements/1.1/"
T0 = dt.datetime(2024, 1, 1)

RECORD_COLUMNS = ("rec_id bigint, run_id bigint, repo_id bigint, identifier string, prefix string, "
                  "status int, body string, error string, fetched_at timestamp")
RESPONSE_COLUMNS = ("resp_id bigint, run_id bigint, verb string, request_url string, status int, "
                    "body string, error string, fetched_at timestamp")


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def dc_element(name: str, text: str | None, lang: str | None = None, prefix: str = "dc") -> str:
    lang_attr = f' xml:lang="{lang}"' if lang else ""
    if text is None:
        return f"<{prefix}:{name}{lang_attr}/>"
    return f"<{prefix}:{name}{lang_attr}>{escape(text)}</{prefix}:{name}>"


def get_record(identifier: str, datestamp: str, fields: list[tuple] | None = None, deleted: bool = False,
               dc_prefix: str = "dc", sets: tuple[str, ...] = ()) -> str:
    """A GetRecord response; ``fields`` holds (name, text[, lang]) tuples."""
    status = ' status="deleted"' if deleted else ""
    specs = "".join(f"<setSpec>{s}</setSpec>" for s in sets)
    header = f"<header{status}><identifier>{escape(identifier)}</identifier><datestamp>{datestamp}</datestamp>{specs}</header>"
    metadata = ""
    if not deleted:
        inner = "".join(dc_element(f[0], f[1], f[2] if len(f) > 2 else None, dc_prefix) for f in fields or [])
        metadata = (f'<metadata><oai_dc:dc xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/" '
                    f'xmlns:{dc_prefix}="{DC}">{inner}</oai_dc:dc></metadata>')
    return (f'<?xml version="1.0" encoding="UTF-8"?><OAI-PMH xmlns="{OAI}"><responseDate>2024-01-01T00:00:00Z</responseDate>'
            f'<request verb="GetRecord">https://repo.example.org/oai</request><GetRecord><record>{header}{metadata}'
            f'</record></GetRecord></OAI-PMH>')


def oai_error(code: str, verb: str = "GetRecord") -> str:
    return (f'<?xml version="1.0" encoding="UTF-8"?><OAI-PMH xmlns="{OAI}"><responseDate>2024-01-01T00:00:00Z</responseDate>'
            f'<request verb="{verb}">https://repo.example.org/oai</request><error code="{code}">made-up error</error></OAI-PMH>')


def envelope(verb: str, inner: str) -> str:
    return (f'<?xml version="1.0" encoding="UTF-8"?><OAI-PMH xmlns="{OAI}"><responseDate>2024-01-01T00:00:00Z</responseDate>'
            f'<request verb="{verb}">https://repo.example.org/oai</request><{verb}>{inner}</{verb}></OAI-PMH>')


def token(value: str | None, cursor: int | None = None, size: int | None = None) -> str:
    attrs = (f' cursor="{cursor}"' if cursor is not None else "") + (f' completeListSize="{size}"' if size is not None else "")
    return f"<resumptionToken{attrs}>{value or ''}</resumptionToken>"


def list_identifiers(headers: list[tuple], resumption: str = "") -> str:
    """headers: (identifier, datestamp, sets, deleted)."""
    out = []
    for ident, stamp, sets, deleted in headers:
        status = ' status="deleted"' if deleted else ""
        specs = "".join(f"<setSpec>{s}</setSpec>" for s in sets)
        out.append(f"<header{status}><identifier>{ident}</identifier><datestamp>{stamp}</datestamp>{specs}</header>")
    return envelope("ListIdentifiers", "".join(out) + resumption)


def list_sets(sets: list[tuple[str, str | None]], resumption: str = "") -> str:
    inner = "".join(f"<set><setSpec>{s}</setSpec>" + (f"<setName>{n}</setName>" if n else "") + "</set>" for s, n in sets)
    return envelope("ListSets", inner + resumption)


def list_formats(prefixes: list[str]) -> str:
    inner = "".join(f"<metadataFormat><metadataPrefix>{p}</metadataPrefix><schema>s-{p}</schema>"
                    f"<metadataNamespace>n-{p}</metadataNamespace></metadataFormat>" for p in prefixes)
    return envelope("ListMetadataFormats", inner)


def identify(name: str, repo_identifier: str) -> str:
    inner = (f"<repositoryName>{name}</repositoryName><baseURL>https://repo.example.org/oai</baseURL>"
             f"<protocolVersion>2.0</protocolVersion><earliestDatestamp>2010-01-01</earliestDatestamp>"
             f"<deletedRecord>persistent</deletedRecord><granularity>YYYY-MM-DD</granularity>"
             f'<description><oai-identifier xmlns="http://www.openarchives.org/OAI/2.0/oai-identifier">'
             f"<scheme>oai</scheme><repositoryIdentifier>{repo_identifier}</repositoryIdentifier></oai-identifier></description>")
    return envelope("Identify", inner)
