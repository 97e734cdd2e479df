"""Serialize and parse individual WARC 1.1 records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from prizeledger.llm.seekable import CorruptBundleError

# Version line and revisit profile defined by the WARC specification.
_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def record_id(crawl: str, page_id: int | str | None) -> str:
    """Return a page's record ID, a URN that ends with the page ID."""
    return f"<urn:crawl:{quote(crawl)}:{'' if page_id is None else page_id}>"


def build_warcinfo_record(crawl: str, date: str, file_name: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(crawl, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, f"format: WARC File Format 1.1\r\nisPartOf: {quote(crawl)}\r\n".encode()
    )


def build_page_record(
    crawl: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    """Build a ``response`` with the payload, or a ``revisit`` of page ``refers_to`` with only its digest and length."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(crawl, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if refers_to is None:
        return _serialize_record(fields, http_header + payload)
    return _serialize_record(
        {
            **fields,
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id(crawl, refers_to),
        },
        http_header,
    )


def parse_pages(content: bytes) -> Iterator[dict]:
    """Yield the responses and revisits from concatenated records, verifying each response's payload digest."""
    end = 0
    while end < len(content):
        fields, start = _parse_header(content, end)
        block = content[start : start + int(fields["Content-Length"])]
        end = start + len(block) + len(_BLANK_LINE)
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue
        http_fields, payload_start = _parse_header(block, 0)
        payload = block[payload_start:] if fields["WARC-Type"] == "response" else None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and _payload_digest(payload) != digest:
            raise CorruptBundleError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest."
            )
        yield {
            "record_id": fields["WARC-Record-ID"],
            "page_id": _parse_page_id(fields["WARC-Record-ID"]),
            "url": (
                None
                if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
                else fields["WARC-Target-URI"]
            ),
            "record_type": fields["WARC-Type"],
            "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "")),
            "payload_bytes": (
                int(http_fields["Content-Length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest,
            "payload": payload,
        }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_header(_WARC_VERSION, {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *[f"{name}: {value}" for name, value in fields.items()]]
        ).encode()
        + _BLANK_LINE
    )


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, start)
    _, *lines = content[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_page_id(urn: str) -> int | None:
    raw_id = urn.rpartition(":")[2].removesuffix(">")
    return int(raw_id) if raw_id else None
