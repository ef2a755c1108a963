"""Parse and serialise WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """Derive a deterministic record id from `parts`, so task retries produce the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


class Record:
    """A WARC record: ordered header fields and a content block."""

    def __init__(self, fields: list[tuple[str, str]], block: bytes):
        self.fields, self.block = fields, block

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        return cls([], block).replace(fields)

    def headers(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def replace(
        self, updates: Mapping[str, object], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields updated. A value of None removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        new_fields = [
            (name, str(value)) for name, value in updates.items() if value is not None
        ]
        return Record(
            unchanged_fields + new_fields, self.block if block is None else block
        )

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP status line and headers (empty if absent) and its payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        header_end = _HTTP_HEADER_END.search(self.block)
        payload_start = header_end.end() if header_end else len(self.block)
        return self.block[:payload_start], self.block[payload_start:]

    def to_member(self, warcinfo_id: str | None) -> bytes:
        """Serialise the record as a gzip member, recomputing its block digest and content length."""
        record = self.replace(
            {
                "WARC-Warcinfo-ID": warcinfo_id,
                "WARC-Block-Digest": sha1_label(self.block),
                "Content-Length": len(self.block),
            }
        )
        header = "".join(f"{name}: {value}\r\n" for name, value in record.fields)
        data = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), self.block)
        return zlib.compress(data, _GZIP_LEVEL, _GZIP_FRAMING)


def parse(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ValueError on malformed or truncated input."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a WARC record, not {line[:40]!r}")
        fields: list[tuple[str, str]] = []
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and fields:
                name, value = fields.pop()
                fields.append((name, f"{value} {header_line.strip()}"))
            else:
                name, _, value = header_line.partition(":")
                fields.append((name, value.strip()))
        length = next(
            (int(v) for name, v in fields if name.lower() == "content-length"), -1
        )
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a WARC record is cut short or has no Content-Length")
        yield Record(fields, block)
