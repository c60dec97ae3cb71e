"""Write pages as WARC 1.1 records, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.plans.joins import lookup
from yearbook.plans.scratch import workspace

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder, with one gzip stream per file.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the row with the largest page_id is stored as a response, and the others become revisits that reference it.
    The ids are stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``.

    Null html becomes an empty payload, and html is never truncated. A null url is written as an empty string, and
    line breaks in a url are percent-encoded. A row with a null page_id is always a response, and duplicate rows
    each get a record. Other columns are ignored. Empty input produces an archive with no records.
    """
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("payload"),
    )
    payloads_df = payloads_df.withColumn("digest", F.sha1("payload"))
    candidates_df = payloads_df.filter(F.octet_length("payload") >= min_revisit_bytes)
    digest_counts_df = candidates_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    with workspace(pages.sparkSession, "archives") as checkpoint:
        joined_df = lookup(
            payloads_df,
            checkpoint(digest_counts_df.filter("copies > 1"), "repeated"),
            ["digest"],
        )
        records_df = joined_df.select(_format_record(captured_at or datetime.now(UTC)))
        writer = records_df.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(str(folder), compression="gzip", lineSep=2 * _LINE_END)


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.col("page_id") < F.col("original")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    escaped_url = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A"
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            F.coalesce(F.col("page_id").cast("string"), "url")
        ),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escaped_url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(F.col("original").cast("string"))
        ),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as the start line, one line per non-null field, and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID so revisits can reference their response and task retries write identical bytes."""
    name_hash = F.md5(F.concat_ws(" ", page_key, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
