"""Metadata and plain-text records derived from WARC response records.

For every archived HTTP response two records are made: ``metadata`` with the
response's headers and digests, and ``conversion`` with the page's text. Both
name the response in WARC-Refers-To and keep its URI and date, so the text can
always be traced to what was fetched.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.llm.page_text import main_text

COLUMNS = ("record_id", "record_type", "refers_to", "target_uri", "date", "content_type", "block_digest", "block")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.IGNORECASE)
_TEXT = re.compile(r"text/|html|xml|json", re.IGNORECASE)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(response: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, _, body = response.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def _joined_chunks(body: bytes) -> bytes:
    """The body of a chunked transfer; what follows a damaged chunk is left out."""
    out = []
    while body:
        size, _, rest = body.partition(b"\r\n")
        try:
            length = int(size.split(b";")[0], 16)
        except ValueError:
            break
        if length <= 0:
            break
        out.append(rest[:length])
        body = rest[length + 2 :]
    return b"".join(out)


def _inflated(body: bytes, wbits: int) -> bytes:
    """What can be decompressed of a body that may be cut off or damaged; gzip may have several members."""
    out = []
    while body:
        stream = zlib.decompressobj(wbits)
        try:
            # In small steps, as a step with an error gives nothing.
            for start in range(0, len(body), 1024):
                out.append(stream.decompress(body[start : start + 1024]))
                if stream.eof:
                    break
        except zlib.error:
            break
        if not stream.eof:
            break
        body = stream.unused_data + body[start + 1024 :] if wbits > zlib.MAX_WBITS else b""
    return b"".join(out)


def _without_coding(coding: str, body: bytes) -> bytes:
    """The body before a content coding was applied; empty for codings that can't be undone here."""
    if coding in ("", "identity", "none"):
        return body
    if coding in ("gzip", "x-gzip"):
        return _inflated(body, 16 + zlib.MAX_WBITS)
    if coding == "deflate":
        return _inflated(body, zlib.MAX_WBITS) or _inflated(body, -zlib.MAX_WBITS)
    return b""


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body as text: chunks joined, decompressed, and decoded by its declared character set or UTF-8.

    Of compressed bodies that were cut off, all that can be read is kept. Other codings
    than gzip and deflate, and types that aren't text, give an empty text.
    """
    named = {name.lower(): value for name, value in headers}
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    kind = named.get("content-type", "text/html")
    for coding in reversed(named.get("content-encoding", "").lower().split(",")):
        body = _without_coding(coding.strip(), body)
    if not _TEXT.search(kind):
        return ""
    charset = _CHARSET.search(kind)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived_records(record_id: str | None, uri: str | None, date: str | None, response: bytes | None) -> list[dict]:
    """The metadata and conversion record of one response."""
    response = response or b""
    status, headers, body = split_response(response)
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers)]
    fields += [("source-block-digest", digest(response)), ("source-payload-digest", digest(body))]
    fields.append(("source-payload-length", str(len(body))))
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields).encode()),
        "conversion": ("text/plain; charset=utf-8", main_text(decoded_body(headers, body)).encode("utf-8", "replace")),
    }
    source = "\n".join((record_id or "", uri or "", date or "", digest(response)))
    return [
        {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>",
            "record_type": kind,
            "refers_to": record_id,
            "target_uri": uri,
            "date": date,
            "content_type": content_type,
            "block_digest": digest(block),
            "block": block,
        }
        for kind, (content_type, block) in blocks.items()
    ]


def serialised(record: dict) -> bytes:
    """A derived record in WARC 1.1 form; such records one after another are a WARC file."""
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Date": record["date"],
        "WARC-Block-Digest": record["block_digest"],
        "Content-Type": record["content_type"],
        "Content-Length": str(len(record["block"])),
    }
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + record["block"] + b"\r\n\r\n"


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response record.

    ``responses`` has record_id, target_uri and date (strings, as in the WARC
    headers) and response (the HTTP response as bytes). Returns the columns of
    ``COLUMNS`` and warc, the whole record in WARC form. Record ids are derived
    from the response, so a rerun gives the same ones. NULL columns stay NULL and
    are left out of the WARC headers; a NULL or empty response gives an empty text.
    """
    kinds = [pa.binary() if name == "block" else pa.string() for name in COLUMNS]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(start, 256).columns), strict=True)
                records = [record for row in rows for record in derived_records(*row)]
                arrays = [pa.array([r[name] for r in records], kind) for name, kind in zip(COLUMNS, kinds, strict=True)]
                arrays.append(pa.array([serialised(r) for r in records], pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, [*COLUMNS, "warc"])

    schema = ", ".join(f"{name} {'binary' if name == 'block' else 'string'}" for name in COLUMNS)
    return responses.select("record_id", "target_uri", "date", "response").mapInArrow(convert, f"{schema}, warc binary")
