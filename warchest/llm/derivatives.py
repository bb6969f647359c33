"""Derive metadata (WAT) and plain-text (WET) records from WARC responses in one pass, without a shuffle.

Headers, digests, identifiers and JSON use Spark built-in functions. Python only decodes payloads and parses markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    inline_outer,
    lit,
    regexp_extract,
    rtrim,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    upper,
    when,
)

from warchest.llm import warc
from warchest.llm.expressions import record
from warchest.llm.web_content import extract_web_content
from warchest.operators.rows import aggregate
from warchest.sources.files import materialize

RESULT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "source_intact",
    "record",
)

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def crawl_derivatives(spark: SparkSession, data_dir: str, *, output: str) -> DataFrame:
    """Write derivatives of the WARC files in ``data_dir`` to the new directory ``output``; return counts per file."""
    derived = materialize(
        derive_records(warc.read_warc(spark, data_dir), keep_others=True), "derivatives"
    )
    write_derivatives(derived, output)
    return aggregate(
        derived,
        ["path"],
        responses="count_if(warc_type = 'metadata')",
        not_intact="count_if(warc_type = 'metadata' AND NOT source_intact)",
        conversions="count_if(warc_type = 'conversion')",
        error="max(error)",
    )


def derive_records(records: DataFrame, *, keep_others: bool = False) -> DataFrame:
    """Derive a ``metadata`` record per response in the binary column ``record``, plus a ``conversion`` if it has text.

    Both reference the response's record ID, list each other as concurrent, and copy its target URI, date, and block
    and payload digests (computed if missing). The metadata is JSON with all WARC and HTTP headers, the title, the meta
    tags and the links. The conversion is the visible text in UTF-8.

    Output rows have the ``RESULT_COLUMNS``, which replace input columns of the same name, and the response's other
    columns. ``source_intact`` is false if the declared length or a SHA-1 or SHA-256 digest does not match. An
    undecodable payload produces only metadata, including the error. Empty text produces an empty conversion, and long
    text is never truncated. Null and non-response records are dropped, or produce a row of nulls with ``keep_others``.
    Empty input produces no rows. Record IDs depend only on the response, so duplicate responses produce duplicates.
    """
    passthrough_columns = records.drop(*RESULT_COLUMNS).columns
    passthrough = struct(
        *(records[f"`{name.replace('`', '``')}`"] for name in passthrough_columns)
    )
    responses = _parse_warc_records(
        records.select(
            passthrough.alias("carried"), col("record").cast("binary").alias("record")
        )
    )
    derived = responses.select(
        *(
            "carried",
            "refers_to",
            "target_uri",
            "date",
            "source_block",
            "source_payload",
            "source_intact",
        ),
        (inline_outer if keep_others else inline)(
            when(responses.is_response, _blocks(responses))
        ),
    )
    derived = derived.withColumn("sha1", F.sha1("block"))
    derived = derived.withColumn("block_digest", warc.format_warc_digest(derived.sha1))
    headers = {
        "WARC-Type": derived.warc_type,
        "WARC-Record-ID": derived.record_id,
        "WARC-Date": derived.date,
        "WARC-Target-URI": derived.target_uri,
        "WARC-Refers-To": derived.refers_to,
        "WARC-Concurrent-To": derived.sibling,
        "WARC-Block-Digest": derived.block_digest,
        "WARC-Source-Block-Digest": derived.source_block,
        "WARC-Source-Payload-Digest": derived.source_payload,
        "Content-Type": derived.content_type,
    }
    return derived.withColumn(
        "record", warc.build_record(headers, derived.block)
    ).select("carried.*", *RESULT_COLUMNS)


def write_derivatives(derived: DataFrame, path: str) -> None:
    """Write ``derive_records`` output as WARC files to the new directory ``path``, partitioned by ``warc_type``."""
    warc.write_warc(derived, path, "warc_type")


def _parse_warc_records(df: DataFrame) -> DataFrame:
    """Parse ``record`` into columns. Each step is a separate projection so that it is evaluated only once."""
    df, head = df.withColumn("head", warc.extract_head(df.record)), col("head")
    df = df.withColumns(
        {
            "headers": warc.normalise_headers(head),
            "block": warc.extract_body(df.record, head),
        }
    )
    header_names = {
        "warc_type": "WARC-Type",
        "refers_to": "WARC-Record-ID",
        "target_uri": "WARC-Target-URI",
        "date": "WARC-Date",
        "length": "Content-Length",
        "source_block": "WARC-Block-Digest",
        "source_payload": "WARC-Payload-Digest",
    }
    df = df.withColumns(
        {column: warc.field(df.headers, name) for column, name in header_names.items()}
    )
    df = df.withColumns(
        {
            "length": df.length.try_cast("int"),
            "is_response": df.warc_type.ilike("response"),
        }
    )
    length = coalesce(df.length, F.length(df.block) - len(warc.BLANK_LINE))
    df = df.withColumn("block", when(df.is_response, substring(df.block, 1, length)))

    is_http = substring(df.block, 1, 5) == lit(b"HTTP/")
    df = df.withColumn("head", when(is_http, warc.extract_head(df.block)))
    payload = when(head.isNull(), df.block).otherwise(warc.extract_body(df.block, head))
    df = df.withColumns({"http": warc.normalise_headers(head), "payload": payload})
    df = df.withColumns(
        {"block_sha1": F.sha1("block"), "payload_sha1": F.sha1("payload")}
    )
    content_type = warc.field(coalesce(df.http, df.headers), "Content-Type")
    encodings = concat_ws(
        ",",
        warc.field(df.http, "Content-Encoding"),
        warc.field(df.http, "Transfer-Encoding"),
    )
    is_intact = (
        df.length.eqNullSafe(F.length("block"))
        & _digest_matches(df.source_block, df.block, df.block_sha1)
        & _digest_matches(df.source_payload, df.payload, df.payload_sha1)
    )
    return df.withColumns(
        {
            "source_intact": is_intact,
            "source_block": coalesce(
                df.source_block, warc.format_warc_digest(df.block_sha1)
            ),
            "source_payload": coalesce(
                df.source_payload, warc.format_warc_digest(df.payload_sha1)
            ),
            "payload_length": F.length("payload"),
            "content": extract_web_content(df.payload, content_type, encodings),
        }
    )


def _digest_matches(declared: Column, content: Column, sha1: Column) -> Column:
    """Check the ``declared`` Base32 or hex digest against ``content``. Missing or unsupported digests pass."""
    value = upper(rtrim(substring_index(declared, ":", -1), lit("=")))

    def equals_digest(hex_digest: Column, num_digits: int) -> Column:
        return (value == warc.hex_to_base32(hex_digest, num_digits)) | (
            value == upper(hex_digest)
        )

    sha1_check = when(declared.rlike("(?i)^sha-?1:"), equals_digest(sha1, 40))
    return sha1_check.when(
        declared.rlike("(?i)^sha-?256:"), equals_digest(sha2(content, 256), 64)
    ).otherwise(True)


def _blocks(responses: DataFrame) -> Column:
    """Build an array with the type, ID and content of each record derived from a response."""
    text = responses.content.text
    record_ids = {
        warc_type: warc.record_id(
            lit(warc_type), responses.headers, responses.block_sha1
        )
        for warc_type in _CONTENT_TYPES
    }

    def build_block(warc_type: str, content: Column, concurrent_id: Column) -> Column:
        return record(
            warc_type=lit(warc_type),
            record_id=record_ids[warc_type],
            sibling=concurrent_id,
            content_type=lit(_CONTENT_TYPES[warc_type]),
            block=content.cast("binary"),
        )

    metadata = build_block(
        "metadata",
        _metadata(responses),
        when(text.isNotNull(), record_ids["conversion"]),
    )
    conversion = build_block("conversion", text, record_ids["metadata"])
    return F.slice(array(metadata, conversion), 1, when(text.isNull(), 1).otherwise(2))


def _metadata(responses: DataFrame) -> Column:
    content, http = responses.content, responses.http
    status = regexp_extract(http, r"^\S+ +([0-9]{3})", 1).try_cast("int")
    http = record(
        status_line=regexp_extract(http, r"^[^\r\n]*", 0),
        status=status,
        headers=warc.fields(http),
    )
    payload = record(
        length=responses.payload_length,
        digest=responses.source_payload,
        error=content.error,
    )
    envelope = record(
        warc_headers=warc.fields(responses.headers),
        intact=responses.source_intact,
        http=when(responses.http.isNotNull(), http),
        payload=payload,
        html=when(
            content.links.isNotNull(),
            record(title=content.title, metas=content.metas, links=content.links),
        ),
    )
    return to_json(envelope, {"ignoreNullFields": "true"})
