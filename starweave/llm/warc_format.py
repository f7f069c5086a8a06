"""Parse and serialise Web ARChive (ISO 28500) records, stored one per gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

# The zlib wbits value that selects the gzip container format.
GZIP_WBITS = 16 + zlib.MAX_WBITS

READ_BYTES = 1 << 15


class DamagedArchive(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails a checksum or digest."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header ``fields`` keyed by lower-case name, and the content ``block``."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, member: bytes) -> "Record":
        """Parse a decompressed gzip member, using only Content-Length to delimit the block."""
        header, _, rest = member.partition(BLANK_LINE)
        fields = _parse_fields(header)
        length = fields.get("content-length", "")
        if not header.startswith(b"WARC/") or not length.isdecimal():
            raise DamagedArchive("no WARC header with a Content-Length")
        if rest[int(length) :] != BLANK_LINE:
            raise DamagedArchive(f"the record doesn't end after {length} bytes")
        return cls(fields, rest[: int(length)])

    @cached_property
    def payload(self) -> bytes:
        """The HTTP body, or the entire block for non-HTTP content types."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        return self.block.partition(BLANK_LINE)[2]

    def verify(self) -> None:
        """Validate digests, except a revisit's payload digest, which describes another record."""
        content_by_field = {"warc-block-digest": self.block}
        if self.fields.get("warc-type") != "revisit":
            content_by_field["warc-payload-digest"] = self.payload
        for name, content in content_by_field.items():
            if name in self.fields and not _digest_matches(self.fields[name], content):
                raise DamagedArchive(f"{name} doesn't match")


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, omitting null fields and adding length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member, buffering one at a time."""
    position, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        offset = position
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BYTES)):
                raise DamagedArchive(f"the member at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise DamagedArchive(
                    f"the member at byte {offset} is no gzip: {error}"
                ) from error
            position += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, b"".join(chunks)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the version line, unfolding indented continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    entries = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in entries}


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    """Return whether an ``algorithm:value`` digest, in hex or Base32, matches the content."""
    algorithm, _, value = expected_digest.lower().partition(":")
    try:
        digest = hashlib.new(algorithm.replace("-", ""), content).digest()
    except ValueError as error:
        raise DamagedArchive(f"unknown digest algorithm {algorithm}") from error
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
