"""Derived WARC records of made-up responses, read back from their written form."""

import gzip

from ticklake.llm.warc import derive, derived_records, digest, page_text, record_bytes

# A made-up page with markup that simple readers trip over.
PAGE = ('<!DOCTYPE html><html lang="fr"><head><title>A &amp; B </title><style>p{}</style><script>var t="</p>";</script></head>'
        "<body><!-- <a href='no'> --><p>Été <b>b</b>old<br>next 1 < 2 <a href='/x?a=1&amp;b'>link</a><p>unclosed <script>lost")


def test_records_link_to_their_response(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n\r\n" + PAGE.encode("latin-1")
    rows = [(1, "<urn:uuid:a>", "http://a/", "2020-01-01T00:00:00Z", {"WARC-IP-Address": "192.0.2.1", "WARC-Truncated": "length", "WARC-Type": "response"}, http),
            (2, None, None, None, None, None), (None, "<urn:uuid:b>", "http://b/", None, {}, b"HTTP/1.1 204\r\n\r\n")]
    frame = spark.createDataFrame(rows, "source_id long, record_id string, target_uri string, date string, "
                                        "headers map<string,string>, http binary")
    got = derived_records(frame).collect()
    assert [(r.source_id, r.record_type) for r in got] == [(i, t) for i in (1, 2, None) for t in ("metadata", "conversion")]
    assert len({r.record_id for r in got}) == 6 and [r.refers_to for r in got] == [r[1] for r in rows for _ in "ab"]
    meta, text = got[:2]
    assert text.block.decode() == "A & B\nÉté bold\nnext 1 < 2 link\nunclosed"
    assert b"status: HTTP/1.1 200 OK\r\n" in meta.block and b"outlink: /x?a=1&b\r\n" in meta.block and b"no" not in meta.block
    assert text.headers == {"WARC-IP-Address": "192.0.2.1", "WARC-Truncated": "length", "WARC-Payload-Digest": digest(PAGE.encode("latin-1"))}
    written = b"".join(record_bytes(r.asDict()) for r in got)
    head, _, rest = gzip.decompress(written).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:a>" in head and rest.startswith(meta.block + b"\r\n\r\nWARC/1.1\r\n")
    assert derived_records(frame).collect() == got and derived_records(frame.limit(0)).count() == 0


def test_packed_bodies():
    plain = b"<title>T</title><p>one<p>two"
    packed = gzip.compress(plain)
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    assert derive("a", {}, head + chunks)[1][4] == b"T\none\ntwo"
    assert derive("a", {}, head + b"zz\r\nbroken")[1][4] == b"zz\nbroken"


def test_long_and_broken_pages():
    assert page_text("<p>x</p>" * 100_000).count("\n") == 99_999
    for piece in ("<a ", "<title>", "<html ", "<a href='x' ", "< ", "<br", "</"):
        assert len(derive("a", {}, b"HTTP/1.1 200 OK\r\n\r\n" + piece.encode() * 100_000)) == 2
