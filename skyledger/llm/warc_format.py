"""Serialization and parsing of WARC 1.1 records and HTTP chunked transfer encoding."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_READ_BYTES = 1 << 24


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and block. Raise ``ValueError`` on invalid framing."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        fields = _parse_fields(b"".join(header_lines))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        parts = []
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            parts.append(stream.read(min(remaining_bytes, _READ_BYTES)))
            if not parts[-1]:
                raise ValueError("a record is cut off")
            remaining_bytes -= len(parts[-1])
        yield fields, b"".join(parts)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with any chunk framing removed. Raise ``ValueError`` if the message is malformed."""
    blank_line = _BLANK_LINE.search(message)
    if not blank_line:
        raise ValueError("the HTTP header does not end")
    position = blank_line.end()
    if (
        not _parse_fields(message[:position])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return message[position:]
    chunks = []
    while chunk_header := _CHUNK_HEADER.match(message, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        if size > len(message) or not (
            line_end := _LINE_END.match(message, chunk_header.end() + size)
        ):
            break
        chunks.append(message[chunk_header.end() : line_end.start()])
        position = line_end.end()
    raise ValueError("the chunk framing is broken")


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}
