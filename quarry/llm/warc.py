"""Derive metadata and plain-text conversion records from captured web responses, in WARC 1.1 form."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.html_text import html_to_text

END = "\r\n\r\n"  # what separates WARC records
SCHEMA = ("doc_id long, record_type string, record_id string, refers_to string, target_uri string, "
          "payload_digest string, block_digest string, block string, record string")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(kind: str, source: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def _fields(pairs: Iterable[tuple]) -> str:
    """Header lines of the fields that have a value."""
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v not in (None, ""))


def _derived(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            payload = (r["body"] or "").encode()
            uri, digest = r["target_uri"] or "", _sha1(payload)
            headers = {k: v for k, v in (r["headers"] or []) if k is not None}
            text = html_to_text(r["body"])
            facts = _fields((
                ("payloadDigest", digest), ("payloadLength", len(payload)), ("textDigest", _sha1(text.encode())),
                ("sourceDate", r["date"]), ("sourceHeaders", json.dumps(headers, sort_keys=True, ensure_ascii=False))))
            for kind, media, block in (("metadata", "application/warc-fields", facts), ("conversion", "text/plain", text)):
                record_id, own = _record_id(kind, r["record_id"]), _sha1(block.encode())
                head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", r["record_id"]),
                        ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", own),
                        ("Content-Type", media), ("Content-Length", len(block.encode()))]
                rows.append((r["doc_id"], kind, record_id, r["record_id"], uri, digest, own, block,
                             f"WARC/1.1\r\n{_fields(head)}\r\n{block}"))
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.record_batch([pa.array(c, pa.int64() if n == "doc_id" else pa.string())
                               for n, c in zip(names, columns)], names)


def derive_records(responses: DataFrame, converted_at: datetime) -> DataFrame:
    """A metadata and a conversion record for every response, dated ``converted_at`` (a time with its zone).

    ``responses`` needs ``doc_id``, ``record_id`` (the response's WARC-Record-ID), ``target_uri``, ``date``
    (WARC-Date text, or null), ``headers`` (map of HTTP headers, or null) and ``body`` (HTML, or null for none); other
    columns are ignored. Both records refer to the response. The metadata block has the digests and the source's
    headers and date, the conversion block the plain text. Ids depend on the response's id alone, so reruns agree.
    ``record`` is the whole record without the blank lines that end it.
    """
    date = converted_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return responses.select("doc_id", "record_id", "target_uri", "date", F.col("headers").cast("map<string,string>")
                            .alias("headers"), "body").mapInArrow(lambda batches: _derived(batches, date), SCHEMA)


def responses_of_pages(pages: DataFrame) -> DataFrame:
    """Pages (``page_id, url, html``) as response records, with ids made from page id and address. Their headers are unknown."""
    key = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    dashed = F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return pages.select(F.col("page_id").alias("doc_id"), F.concat(F.lit("<urn:uuid:"), dashed, F.lit(">"))
                        .alias("record_id"), F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
                        F.lit(None).cast("map<string,string>").alias("headers"),
                        F.col("html").alias("body"))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as gzip WARC files, one per partition."""
    records.select("record").write.option("lineSep", END).option("compression", "gzip").text(path)
