"""Deriving metadata and plain-text records from archived web responses.

Each response gives two records that refer to it: a conversion with the plain text of its
page, and metadata with the headers and the digest of the source. Records serialise as
WARC 1.1 and can be written as archive files.
"""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|noscript|template)\b.*?</\1\s*>"
_BLOCK = (r"/?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|"
          r"ol|option|p|pre|section|table|td|th|tr|ul)\b")
_BLOCKS = rf"(?i)<{_BLOCK}[^>]*>"
#: All other tags. A '<' before anything else, such as a space or a digit, is text.
_INLINE = rf"(?i)<(?!{_BLOCK})[a-z/!?][^>]*>"


def plain_text(page: Column) -> Column:
    """The visible text of an HTML page, a line for each block; empty for a null."""

    @F.arrow_udf("string")
    def unescape(texts: pa.Array) -> pa.Array:
        return pa.array([t and html.unescape(t).replace("\xa0", " ") for t in texts.to_pylist()], pa.string())

    visible = F.regexp_replace(F.coalesce(page, F.lit("")), _HIDDEN, " ")
    # Single spaces, by far the most frequent white space, are no matches and cost nothing.
    visible = F.regexp_replace(visible, r"\s{2,}|[\t\n\r\f\x0B]", " ")
    # Block tags go last: without them, an unclosed tag would reach into later blocks.
    text = unescape(F.regexp_replace(F.regexp_replace(visible, _INLINE, ""), _BLOCKS, "\n"))
    return F.btrim(F.regexp_replace(F.regexp_replace(text, r"[ \t]{2,}|\t", " "), r" ?\n\s*", "\n"), F.lit(" \n"))


def _record_id(source: Column, kind: str) -> Column:
    """A record id that the source's id and the kind of the record determine."""
    digest = F.md5(F.concat_ws(" ", F.lit(kind), source).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def _fields(*pairs: tuple[str, Column]) -> Column:
    """Lines of the form ``name: value``, without those whose value is null."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in pairs])


def derive_records(responses: DataFrame) -> DataFrame:
    """The metadata and the conversion record of each response.

    ``responses`` has the columns record_id, target_uri, date, http_headers (the status line and the
    headers as received), payload (the page) and payload_digest. Other columns are kept, unless one is
    named like a column of the result: record_type, record_id, refers_to, concurrent_to,
    source_digest, block_digest, headers and block.

    Both records refer to the response and to each other. The metadata block holds the title, the
    source's digest, computed if it is missing, and each of its headers. A null page converts to an empty
    text; a null id gives records without a refers-to header; null headers are left out. Equal ids
    give equal record ids. An empty table gives no rows.
    """
    own = ("record_type", "record_id", "refers_to", "concurrent_to", "source_digest", "block_digest", "headers", "block")
    used = ("target_uri", "date", "http_headers", "payload", "payload_digest")
    extra = [c for c in responses.columns if c not in (*own, *used)]
    source = F.coalesce("record_id", F.concat_ws(" ", "target_uri", F.col("date").cast("string"), "payload"))
    ids = {kind: _record_id(source, kind) for kind in ("metadata", "conversion")}
    digest = F.coalesce("payload_digest", F.concat(F.lit("sha256:"), F.sha2(F.coalesce("payload", F.lit("")).cast("binary"), 256)))
    title = F.nullif(F.btrim(F.regexp_replace(F.regexp_extract("payload", r"(?is)<title[^>]*>(.*?)</title", 1), r"\s+", " ")), F.lit(""))
    lines = F.filter(F.split(F.col("http_headers"), r"\r?\n"), lambda line: line != "")
    sourced = F.array_join(F.transform(lines, lambda line: F.concat(F.lit("source-header: "), line, F.lit("\r\n"))), "")
    described = F.concat(_fields(("title", title), ("source-digest", digest)), F.coalesce(sourced, F.lit("")))

    def record(kind: str, other: str, mime: str, block: Column) -> Column:
        return F.struct(F.lit(kind).alias("record_type"), ids[kind].alias("record_id"), ids[other].alias("concurrent_to"),
                        F.lit(mime).alias("mime"), block.alias("block"))

    both = responses.select(*extra, "target_uri", "date", F.col("record_id").alias("refers_to"), digest.alias("source_digest"),
                            F.explode(F.array(record("metadata", "conversion", "application/warc-fields", described),
                                              record("conversion", "metadata", "text/plain; charset=utf-8", plain_text(F.col("payload"))))).alias("r"))
    both = both.select(*extra, "target_uri", "date", "refers_to", "source_digest", "r.*").withColumn(
        "block_digest", F.concat(F.lit("sha256:"), F.sha2(F.col("block").cast("binary"), 256)))
    headers = F.concat(F.lit("WARC/1.1\r\n"), _fields(
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("target_uri")), ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Concurrent-To", F.col("concurrent_to")), ("WARC-Block-Digest", F.col("block_digest")),
        ("Content-Type", F.col("mime")), ("Content-Length", F.octet_length("block"))))
    return both.select(*extra, "target_uri", "date", *own[:6], headers.alias("headers"), "block")


def write_archive(records: DataFrame, path: str) -> None:
    """Writes records as compressed WARC files, a file for each partition."""
    serialised = records.select(F.concat("headers", F.lit("\r\n"), "block").alias("value"))
    serialised.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
