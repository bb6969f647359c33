"""All sites and records in these tests, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib

import pytest
from pyspark.sql.functions import lit

from tests.support import to_multiset, final_plan, collect_multiset
from warchest import cli
from warchest.llm import web_content
from warchest.llm.derivatives import RESULT_COLUMNS, derive_records
from warchest.llm.warc import read_warc
from warchest.llm.web_content import read_content

PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute;  menu</title><META name=robots content='no index'>
<style>p{color:red}</style><script>var tag = "</p>";</script></head><body><!-- <p>unseen</p> -->
<h1>Soup &amp; br<b>ea</b>d</h1><p title="a > b">Only 2 < 3
  €<br>See <a class=x href="/more?a=1&amp;b=2"><i>more</i> here</a><img src=pic.png></body></html>"""
PAGE_TEXT = "Café menu\nSoup & bread\nOnly 2 < 3 €\nSee more here"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(payload, http_headers="Content-Type: text/html", number=1, **overrides):
    block = (
        payload
        if http_headers is None
        else f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-05-01T10:00:00Z",
        "WARC-Target-URI": f"https://example.org/{number}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(payload),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def parsed(record):
    raw_headers, _, body = bytes(record).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    assert body == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


def run_derive_records(spark, *records):
    return derive_records(
        spark.createDataFrame(list(enumerate(records)), "number INT, record BINARY")
    )


def test_response_yields_linked_metadata_and_conversion_records_with_provenance(spark):
    source = response(
        PAGE.encode(),
        "content-type: text/html;\r\n charset=utf-8\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2",
    )
    result = run_derive_records(spark, source)
    (metadata, envelope), (conversion, text) = (
        parsed(row.record) for row in result.collect()
    )
    source_headers, envelope = parsed(source)[0], json.loads(envelope)
    assert text.decode() == PAGE_TEXT
    digests = ("Block-Digest", "Payload-Digest")
    for headers, linked_headers, warc_type in (
        (metadata, conversion, "metadata"),
        (conversion, metadata, "conversion"),
    ):
        assert (headers["WARC-Type"], headers["WARC-Refers-To"]) == (
            warc_type,
            "<urn:test:1>",
        )
        assert (
            headers["WARC-Record-ID"]
            != headers["WARC-Concurrent-To"]
            == linked_headers["WARC-Record-ID"]
        )
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 3
        assert all(
            headers[f"WARC-{name}"] == source_headers[f"WARC-{name}"]
            for name in ("Date", "Target-URI")
        )
        assert all(
            headers[f"WARC-Source-{name}"] == source_headers[f"WARC-{name}"]
            for name in digests
        )
    assert {
        field["name"]: field["value"] for field in envelope["warc_headers"]
    } == source_headers
    assert (envelope["intact"], envelope["http"]["status"]) == (True, 200)
    assert [field["value"] for field in envelope["http"]["headers"]] == [
        "text/html; charset=utf-8",
        "a=1",
        "b=2",
    ]
    assert envelope["html"] == {
        "title": "Café menu",
        "metas": [{"name": "robots", "content": "no index"}],
        "links": [
            {"path": "A@/href", "url": "/more?a=1&b=2", "text": "more here"},
            {"path": "IMG@/src", "url": "pic.png"},
        ],
    }
    plan = final_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_malformed_and_edge_case_records(spark):
    gzipped = gzip.compress(b"<p>caf\xe9 \x80")
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    http_headers = "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    sha256 = hashlib.sha256(b"ok")
    cases = [
        (response(chunked, http_headers), True, "café €"),
        (response(chunked[:-12], http_headers), True, None),
        (response(b""), True, ""),
        (response(b"<p>word" * 300_000), True, "\n".join(["word"] * 300_000)),
        (response(b"\x89PNG\xff\r\n\r\n\0", "Content-Type: image/png"), True, None),
        (
            response(b"a <b>\n\n\xff", None, Content_Type="text/plain"),
            True,
            "a <b>\n\n�",
        ),
        (
            response(
                b"HTTP/1.0 404\nA: \xff\n\n<p>x\r\n\r\ny",
                None,
                WARC_Payload_Digest=None,
            ),
            True,
            "x y",
        ),
        (response(b"fine").replace(b"fine", b"FINE"), False, "FINE"),
        (response(b"cut short")[:-9], False, "cut"),
        (
            response(
                b"ok",
                WARC_Payload_Digest=f"SHA256:{base64.b32encode(sha256.digest()).decode()}",
            ),
            True,
            "ok",
        ),
        (
            response(b"no", WARC_Payload_Digest=f"sha256:{sha256.hexdigest()}"),
            False,
            "no",
        ),
        (
            response(
                b"x", WARC_Record_ID=None, WARC_Target_URI=None, Content_Length="?"
            ),
            False,
            "x",
        ),
    ]
    ignored = [None, b"", b"\xffnot a record", response(b"GET /", WARC_Type="request")]
    rows = run_derive_records(
        spark, *(record for record, _, _ in cases), *ignored
    ).collect()
    assert [
        (row.number, row.source_intact) for row in rows if row.warc_type == "metadata"
    ] == [(number, intact) for number, (_, intact, _) in enumerate(cases)]
    blocks = {
        (row.number, row.warc_type): parsed(row.record)[1].decode() for row in rows
    }
    assert [blocks.get((number, "conversion")) for number in range(len(cases))] == [
        text for _, _, text in cases
    ]
    assert (
        json.loads(blocks[1, "metadata"])["payload"]["error"] == "a chunk is cut short"
    )
    assert json.loads(blocks[6, "metadata"])["payload"]["digest"] == sha1(
        b"<p>x\r\n\r\ny"
    )


def test_handles_duplicates_passthrough_columns_and_empty_input(spark):
    extra_columns = ["head", "block", "carried", "content", "a.b", "x`y"]
    records = spark.createDataFrame([[response(b"a")]] * 2, "record BINARY")
    result = derive_records(
        records.withColumns(
            dict.fromkeys([*extra_columns, "Warc_Type"], lit("foreign"))
        )
    )
    assert result.columns == [*extra_columns, *RESULT_COLUMNS]
    assert collect_multiset(result.drop(*RESULT_COLUMNS)) == {
        ("foreign",) * len(extra_columns): 4
    }
    assert list(collect_multiset(derive_records(records)).values()) == [2, 2]
    assert run_derive_records(spark).collect() == []


def test_reads_converts_and_writes_warc_files(spark, tmp_path):
    records = [
        response(b"<p>\xff page\r\n\r\nWARC/1.0 %d" % number, number=number)
        for number in range(6)
    ]
    files = {
        "a b.warc.gz": b"".join(map(gzip.compress, records[:3])),
        "plain.warc": b"".join(records[3:5]),
        "cut.warc.gz": gzip.compress(records[5]) + gzip.compress(records[0])[:-30],
        "other.warc": b"<html>Busy</html>",
        "empty.warc": b"",
    }
    (tmp_path / "crawl").mkdir()
    for name, content in files.items():
        (tmp_path / "crawl" / name).write_bytes(content)
    crawl = read_warc(spark, str(tmp_path / "crawl"))
    assert collect_multiset(crawl, "record") == to_multiset(
        *([record] for record in records), [None], [None]
    )
    assert collect_multiset(crawl.filter("error IS NOT NULL"), "offset") == to_multiset(
        [0], [len(records[5])]
    )

    result = derive_records(crawl)
    cli.main(
        f"crawl_derivatives {tmp_path}/crawl --output {tmp_path}/out --save {tmp_path}/counts".split(),
        ["llm"],
    )
    counts = spark.read.parquet(f"{tmp_path}/counts").selectExpr(
        "responses", "conversions", "error IS NOT NULL"
    )
    assert collect_multiset(counts) == to_multiset(
        [3, 3, False], [2, 2, False], [1, 1, True], [0, 0, True]
    )
    for warc_type in ("metadata", "conversion"):
        written = collect_multiset(
            read_warc(spark, str(tmp_path / f"out/warc_type={warc_type}")), "record"
        )
        assert len(written) == 6 and written == collect_multiset(
            result.filter(result.warc_type == warc_type), "record"
        )


@pytest.mark.parametrize(
    ("payload", "content_type", "codings", "text"),
    [
        (zlib.compress(b"plain"), "text/plain", "deflate", "plain"),
        (
            zlib.compress(b"plain", wbits=-15),
            "text/plain",
            "Deflate, identity",
            "plain",
        ),
        ("<meta charset=koi8-r>да".encode("koi8-r"), None, "", "да"),
        ("é".encode("utf-16"), "text/plain; charset=ascii", "", "é"),
        ("é".encode(), "text/plain; charset=rot13", "", "é"),
        (b"shown<script>never closed <p>", "text/html", "", "shown"),
        (b"<a '" * 50_000, "text/html", "", "<a '" * 50_000),
        (b"not gzip", "text/html", "gzip", None),
        (gzip.compress(b" " * 2000), "text/plain", "gzip", None),
    ],
    ids=range(9),
)
def test_decodes_payloads_and_rejects_decompression_bombs(
    monkeypatch, payload, content_type, codings, text
):
    monkeypatch.setattr(web_content, "MAX_INFLATED_BYTES", 1000)
    content = read_content(payload, content_type, codings)
    assert (content.get("text"), "error" in content) == (text, text is None)
