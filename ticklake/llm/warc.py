"""Derive metadata and plain-text conversion records from WARC response records.

Input rows are responses: ``record_id, target_uri, date, headers`` (the WARC
headers) and ``http`` (the stored HTTP message).  Each gives two records, as
crawl archives keep them beside the responses: ``metadata`` with the response's
status, type, language, title and links, and ``conversion`` with the page's text.
"""

from __future__ import annotations

import base64
import gzip
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|head|body|blockquote|pre)"
                    r"|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-z][^>]*>", re.I)
_ATTRIBUTE = r"""[\s"'/]{}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
_HREF, _LANG = (re.compile(_ATTRIBUTE.format(name), re.I) for name in ("href", "lang"))
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
#: WARC headers that describe the response record itself; its derived records repeat all others.
OWN_HEADERS = {"warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date", "warc-block-digest", "content-type",
               "content-length"}

SCHEMA = ("source_id {kind}, record_type string, record_id string, refers_to string, target_uri string, date string, "
          "content_type string, headers map<string,string>, block_digest string, block binary")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def _visible(page: str) -> tuple[str, str]:
    """The page without comments and scripts, cut after its last tag, so that no search runs on to the end in vain."""
    bare = _HIDDEN.sub(" ", page)
    end = bare.rfind(">") + 1
    return bare[:end], bare[end:]


def page_text(page: str) -> str:
    """What a reader sees: no markup, scripts or styles; one line per block, without empty lines."""
    tagged, rest = _visible(page)
    bare = html.unescape(_TAG.sub(lambda tag: "\n" if _BREAK.match(tag[0]) else "", tagged) + rest)
    lines = (" ".join(line.split()) for line in bare.split("\n"))
    return "\n".join(line for line in lines if line)


def parse_http(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case) and body of a stored HTTP message."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _unpacked(body: bytes, http: dict[str, str]) -> bytes:
    """The body without chunks and compression; as it stands where these are broken or unknown."""
    try:
        if http.get("transfer-encoding", "").lower() == "chunked":
            parts, at = [], 0
            while size := int(body[at : (line := body.index(b"\r\n", at))].split(b";")[0], 16):
                parts.append(body[line + 2 : line + 2 + size])
                at = line + size + 4
            body = b"".join(parts)
        if http.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    except (ValueError, zlib.error):
        pass
    return body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _fields(page: str, status: str, content_type: str) -> bytes:
    """The metadata block: one ``name: value`` line for each fact."""
    tagged, _ = _visible(page)
    one_line = lambda text: " ".join(html.unescape(text).split())
    language, title, links = [], [], []
    for tag in _TAG.finditer(tagged):
        name = tag[0][1:6].lower()
        if name.startswith("a") and (m := _HREF.search(tag[0])) and not name[1:2].isalnum():
            links.append(("outlink", one_line(next(filter(None, m.groups()), ""))))
        elif name.startswith("html") and not language and (m := _LANG.search(tag[0])):
            language.append(("language", one_line(next(filter(None, m.groups()), ""))))
        elif name == "title" and not title:
            title.append(("title", one_line(tagged[tag.end() :].partition("</")[0])))
    found = [("status", status), ("content-type", content_type), *language, *title, *links]
    return "".join(f"{name}: {value}\r\n" for name, value in found).encode()


def derive(record_id: str, headers: dict[str, str], message: bytes) -> list[tuple]:
    """Type, id, content type, headers and block of the two records that a response gives."""
    status, http, body = parse_http(message)
    kept = {name: value for name, value in headers.items() if value and name.lower() not in OWN_HEADERS}
    kept.setdefault("WARC-Payload-Digest", digest(body))
    page = _decoded(_unpacked(body, http), http.get("content-type", ""))
    blocks = [("metadata", "application/warc-fields", _fields(page, status, http.get("content-type", ""))),
              ("conversion", "text/plain", page_text(page).encode())]
    return [(kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>", content, kept, block)
            for kind, content, block in blocks]


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for every response, linked to it by ``refers_to``.

    ``responses`` has ``source_id`` and the columns named above.  Record ids
    follow from the response's id, so a rerun gives the same records, and
    responses that repeat give records that repeat; without an id they follow
    from its address, date and message.  A null message counts as empty; null
    ids, addresses and dates stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = zip(*[batch.column(c).to_pylist() for c in ("record_id", "target_uri", "date", "headers", "http")])
            rows = [(i, r) for i, (own, uri, date, headers, message) in enumerate(responses)
                    for r in derive(own or f"{uri} {date} {digest(message or b'')}", dict(headers or ()), message or b"")]
            at = pa.array([i for i, _ in rows], pa.int64())
            kind, own, content, kept, block = ([r[k] for _, r in rows] for k in range(5))
            take = lambda name: batch.column(name).take(at)
            yield pa.RecordBatch.from_arrays(
                [take("source_id"), pa.array(kind, pa.string()), pa.array(own, pa.string()), take("record_id"), take("target_uri"),
                 take("date"), pa.array(content, pa.string()),
                 pa.array([list(k.items()) for k in kept], pa.map_(pa.string(), pa.string())),
                 pa.array(list(map(digest, block)), pa.string()), pa.array(block, pa.binary())],
                names=["source_id", "record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "headers",
                       "block_digest", "block"])

    columns = responses.select("source_id", *[F.col(c).cast("string") for c in ("record_id", "target_uri", "date")],
                               F.col("headers").cast("map<string,string>"), F.col("http").cast("binary"))
    return columns.mapInArrow(run, SCHEMA.format(kind=responses.schema["source_id"].dataType.simpleString()))


def record_bytes(record: dict) -> bytes:
    """A record as WARC/1.1 writes it, in a gzip member of its own, so that files are members one after another."""
    head = {"WARC-Type": record["record_type"], "WARC-Record-ID": record["record_id"], "WARC-Refers-To": record["refers_to"],
            "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"], **dict(record["headers"]),
            "WARC-Block-Digest": record["block_digest"], "Content-Type": record["content_type"],
            "Content-Length": str(len(record["block"]))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + record["block"] + b"\r\n\r\n", mtime=0)
