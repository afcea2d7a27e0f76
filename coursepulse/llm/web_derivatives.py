"""Metadata and plain-text conversions of web captures in WARC format.

Every ``response`` record gives a ``metadata`` record (title, language, links) and a
``conversion`` record (the page's text).  Both name the response they were made
from in ``WARC-Refers-To``, name each other in ``WARC-Concurrent-To``, and carry its
target, date and payload digest, so a derivative can be traced and checked without
the capture.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that may stand in a page's head; any other one ends it.
_HEAD = {"html", "head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
_SILENT = {"script", "style", "noscript", "template", "head"}
_BREAKS = {"p", "div", "br", "li", "tr", "table", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "nav", "header", "footer", "blockquote", "pre"}
#: Headers of the response that its derivatives repeat.
_INHERITED = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest")

_SCHEMA = "refers_to string, type string, record_id string, target_uri string, content string, record binary"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record in WARC/1.1 format, with its length and block digest added."""
    lines = [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record; no headers if it is not one."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/"):
        return {}, b""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    size = headers.get("content-length", "")
    return headers, rest[: int(size)] if size.isdigit() else rest


class _Page(HTMLParser):
    def __init__(self, base: str):
        super().__init__(convert_charrefs=True)
        self.base, self.language, self.title = base, "", ""
        self.links: list[str] = []
        self.text: list[str] = []
        self.inside: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = dict(attrs)
        if tag == "html":
            self.language = values.get("lang") or ""
        elif tag == "a" and values.get("href"):
            try:
                self.links.append(urljoin(self.base, values["href"]))
            except ValueError:  # an address that is not one
                self.links.append(values["href"])
        if tag == "body":
            self.inside.clear()
        elif tag not in _HEAD:
            self._leave_head()
        if tag in _SILENT or tag == "title":
            self.inside.append(tag)
        if tag in _BREAKS:
            self.text.append("\n")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.inside:
            del self.inside[self.inside.index(tag) :]
        if tag in _BREAKS:
            self.text.append("\n")

    def _leave_head(self) -> None:
        """Closing the head and opening the body are both optional."""
        if self.inside[-1:] == ["head"]:
            self.inside.pop()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Odd declarations, such as ``<![if IE]>``, are comments up to the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if self.inside and self.inside[-1] == "title":
            self.title += data
        elif not self.inside:
            self.text.append(data)

    def plain(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.text).split("\n"))
        return "\n".join(line for line in lines if line)


def _chunks(body: bytes) -> Iterator[bytes]:
    """The parts of a body sent in chunks, as far as they are whole."""
    at = 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"\s*([0-9A-Fa-f]{1,15})\s*(;|$)", body[at:end])
        if not size or not int(size[1], 16):
            return
        at = end + 2 + int(size[1], 16)
        yield body[end + 2 : at]
        at += 2


def payload_of(http: bytes, body: bytes) -> tuple[bytes, bytes]:
    """What was sent with the HTTP headers ``http``: as it came out of its chunks, and
    unpacked.  Bodies that belie their headers are left as they are, and of a damaged
    one that part counts which can be read."""
    if re.search(rb"(?im)^transfer-encoding:.*chunked", http) and re.match(rb"\s*[0-9A-Fa-f]+\s*(;[^\r\n]*)?\r\n", body):
        body = b"".join(_chunks(body))
    if re.search(rb"(?im)^content-encoding:.*(gzip|deflate)", http):
        for wrapped in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a header of its own, or bare
            unpack, parts = zlib.decompressobj(wrapped), []
            try:
                for first in range(0, len(body), 1 << 16):
                    parts.append(unpack.decompress(body[first : first + (1 << 16)]))
            except zlib.error:
                pass
            if any(parts):
                return body, b"".join(parts)
    return body, body


def _read_page(target: str, html: str) -> _Page | None:
    """The page, or none if it can't be parsed."""
    page = _Page(target)
    try:
        page.feed(html)
        page.close()
    except (AssertionError, ValueError):
        return None
    return page


def _id_for(source: str, kind: str) -> str:
    """The same derivative always gets the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"


def _derived(record: bytes) -> Iterator[tuple]:
    headers, block = read_record(record)
    source = headers.get("warc-record-id")
    if headers.get("warc-type") != "response" or not source:
        return
    http, _, body = block.partition(b"\r\n\r\n")
    payload, page_bytes = payload_of(http, body)
    charset = re.search(rb"(?im)^content-type:.*charset=\"?([\w-]+)", http)
    try:
        html = page_bytes.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:  # an unknown charset
        html = page_bytes.decode("utf-8", "replace")
    target = headers.get("warc-target-uri", "")
    page = _read_page(target, html)
    if page is None:
        return
    inherited = {"WARC-Payload-Digest": digest(payload)} | {name: headers[name.lower()] for name in _INHERITED if name.lower() in headers}
    ids = {kind: _id_for(source, kind) for kind in ("metadata", "conversion")}
    fields = [("title", " ".join(page.title.split())), ("language", page.language), *(("outlink", link) for link in page.links)]
    contents = {"metadata": ("application/warc-fields", "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value)), "conversion": ("text/plain; charset=utf-8", page.plain())}
    for kind, (content_type, content) in contents.items():
        other = ids["conversion" if kind == "metadata" else "metadata"]
        lines = [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source), ("WARC-Concurrent-To", other), *inherited.items(), ("Content-Type", content_type)]
        content = content.encode("utf-8", "replace")
        yield source, kind, ids[kind], target, content.decode(), warc_record(lines, content)


def _derive(n_kept: int):
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                made = [(row, *derived) for row, record in enumerate(part.column(n_kept).to_pylist()) for derived in _derived(record or b"")]
                rows, *columns = zip(*made, strict=True) if made else [()] * 7
                kinds = [pa.string()] * 5 + [pa.binary()]
                kept = [part.column(k).take(pa.array(rows, pa.int64())) for k in range(n_kept)]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True))], names=[*part.schema.names[:n_kept], "refers_to", "type", "record_id", "target_uri", "content", "record"])

    return derive


def derivatives(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two derived records for every response in ``captures(record)``, where
    ``record`` holds one WARC record as bytes.

    Returns the columns ``keep`` and ``refers_to, type, record_id, target_uri``, the
    derivative's ``content`` and its complete WARC ``record``.  Records of other
    types, null or damaged ones, responses without an id and pages that can't be parsed
    give nothing.  Chunked and compressed pages are unpacked.  An empty page gives an
    empty conversion.  Repeated captures give the same derivatives
    again, under the same ids.
    """
    rows = captures.select(*keep, F.col("record").cast("binary").alias("record"))
    fields = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in keep)
    return rows.mapInArrow(_derive(len(keep)), fields + _SCHEMA)
