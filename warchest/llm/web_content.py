"""Decode the transfer and content encodings of HTTP payloads and extract visible text, title, links and meta tags."""

from __future__ import annotations

import codecs
import html
import io
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# A payload whose decompressed size exceeds this limit is reported as a decompression bomb.
MAX_INFLATED_BYTES = 256 << 20

_CONTENT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "title": pa.string(),
        "links": pa.list_(
            pa.struct({"path": pa.string(), "url": pa.string(), "text": pa.string()})
        ),
        "metas": pa.list_(pa.map_(pa.string(), pa.string())),
        "error": pa.string(),
    }
)

# Elements that start a new line of text, and the URL attribute of each link element.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th title tr ul"
).split()
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_COMPRESSION_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}

# No pattern scans past the next "<" and then fails, which avoids quadratic matching time on malformed markup.
_INSIDE_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)[\s>].*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<(/?[A-Za-z!?][^\s<>/]*+)({_INSIDE_TAG})>")
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_LINE_BREAKS = {tag: "\0" for name in _BLOCK_ELEMENTS for tag in (name, f"/{name}")}


def extract_web_content(
    payload: Column, content_type: Column, codings: Column
) -> Column:
    """Parse ``payload`` into a struct of ``text``, ``title``, ``links``, ``metas`` and ``error``.

    ``codings`` lists the encodings in the order they were applied. ``text`` is null for null, non-text and corrupt
    payloads; corrupt payloads also set ``error``.
    """

    @arrow_udf(from_arrow_type(_CONTENT_TYPE))
    def parse_payloads(
        payloads: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        bodies = (value.as_py() for value in payloads)
        return pa.array(
            map(read_content, bodies, content_types.to_pylist(), encodings.to_pylist()),
            _CONTENT_TYPE,
        )

    return parse_payloads(payload, content_type, codings)


def read_content(payload: bytes | None, content_type: str | None, codings: str) -> dict:
    if payload is None:
        return {}
    media_type = (content_type or "").partition(";")[0].strip().lower()
    if media_type and not media_type.startswith("text/") and "html" not in media_type:
        return {}
    try:
        for coding in reversed(codings.lower().replace(",", " ").split()):
            payload = _decode_payload(payload, coding)
    except (ValueError, OSError, zlib.error) as error:
        return {"error": str(error)}
    if "html" in media_type or not media_type and payload.lstrip().startswith(b"<"):
        return _parse_html(
            _decode_text(payload, f"{content_type};".encode() + payload[:1024])
        )
    return {"text": _decode_text(payload, content_type.encode())} if media_type else {}


def _decode_payload(payload: bytes, coding: str) -> bytes:
    if coding == "identity" or not payload:
        return payload
    if coding == "chunked":
        stream, chunks = io.BytesIO(payload), []
        while size := int(stream.readline().partition(b";")[0], 16):
            if not 0 < size <= len(payload) - stream.tell():
                raise ValueError("a chunk is cut short")
            chunks.append(stream.read(size))
            stream.readline()
        return b"".join(chunks)
    if coding == "deflate":
        # Servers send deflate both with and without the zlib header.
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if payload[0] & 0x0F == 8 else -zlib.MAX_WBITS
        )
        decompressed = decompressor.decompress(payload, MAX_INFLATED_BYTES + 1)
    elif coding in _COMPRESSION_CODECS:
        decompressed = pa.input_stream(
            pa.py_buffer(payload), _COMPRESSION_CODECS[coding]
        ).read(MAX_INFLATED_BYTES + 1)
    else:
        raise ValueError(f"unknown coding {coding}")
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise ValueError(
            f"the payload inflates to more than {MAX_INFLATED_BYTES} bytes"
        )
    return decompressed


def _decode_text(payload: bytes, charset_hints: bytes) -> str:
    """Decode ``payload`` using its byte order mark, falling back to the first declared charset and then UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)):
        return payload.decode("utf-16", "replace")
    charset_match = (
        None if payload.startswith(codecs.BOM_UTF8) else _CHARSET.search(charset_hints)
    )
    try:
        charset = (
            codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
        )
        if charset != "utf-8":
            # Browsers treat ASCII and ISO-8859-1 as Windows-1252. Some codecs emit lone surrogates, invalid in UTF-8.
            text = payload.decode(
                "cp1252" if charset in ("ascii", "iso8859-1") else charset, "replace"
            )
            return text.encode(errors="replace").decode()
    except (LookupError, UnicodeError):
        pass
    return payload.removeprefix(codecs.BOM_UTF8).decode(errors="replace")


def _parse_html(markup: str) -> dict:
    parts = _TAG.split(_HIDDEN_MARKUP.sub("", markup.replace("\0", "")))
    tags = [tag.lower() for tag in parts[1::3]]
    raw_attributes = parts[2::3]
    texts = parts[3::3]
    visible_text = html.unescape(
        parts[0]
        + "".join([_LINE_BREAKS.get(tag, "") + text for tag, text in zip(tags, texts)])
    )
    links, metas, open_anchor = [], [], None
    for index, tag in enumerate(tags):
        if tag == "meta":
            metas.append(_parse_attributes(raw_attributes[index]))
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(raw_attributes[index]).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
            open_anchor = (links[-1], index) if tag == "a" else open_anchor
        elif tag == "/a" and open_anchor:
            (link, start), open_anchor = open_anchor, None
            link["text"] = _collapse_whitespace(
                html.unescape("".join(texts[start:index]))
            )
    title = (
        _collapse_whitespace(html.unescape(texts[tags.index("title")]))
        if "title" in tags
        else None
    )
    text = "\n".join(filter(None, map(_collapse_whitespace, visible_text.split("\0"))))
    return {"text": text, "title": title, "links": links, "metas": metas}


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())
