"""List and read ZIP members using the central directory and a few range reads, without extracting the archive."""

import io
import struct
import zlib
from typing import NamedTuple

import pyarrow as pa

from firmweave.errors import FirmweaveError

STORED, DEFLATED = 0, 8


class ArchiveError(FirmweaveError, ValueError):
    """Raised when an archive, index or record is corrupt or uses a format that cannot be read in place."""


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: struct.Struct

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.fields.size
        ):
            raise ArchiveError("The ZIP directory is damaged.")
        return self.fields.unpack_from(data, offset)


# Signature and binary layout of each ZIP record type. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", struct.Struct("<12xIIH"))
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", struct.Struct("<40xQQ"))
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_EXTRA_ID = 0x0001
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 2**20


class ZipMember(NamedTuple):
    """A ZIP entry's name, compression method, compressed size and local header offset."""

    name: str
    method: int
    stored_size: int
    header_offset: int


def list_members(archive: pa.NativeFile) -> list[ZipMember]:
    """Return the central directory entries, reading sizes and offsets beyond 4 GiB from their ZIP64 fields."""
    directory = archive.read_at(*_locate_central_directory(archive))
    members, pos = [], 0
    while pos < len(directory):
        flags, method, stored_size, size, *lengths, header_offset = (
            _CENTRAL_HEADER.read(directory, pos)
        )
        pos += _CENTRAL_HEADER.fields.size
        name, extra, _ = struct.unpack_from(
            "{}s{}s{}s".format(*lengths), directory, pos
        )
        pos += sum(lengths)
        if flags & _ENCRYPTED:
            raise ArchiveError("The package is encrypted.")
        _, stored_size, header_offset = _resolve_zip64_values(
            [size, stored_size, header_offset], extra
        )
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        members.append(
            ZipMember(name.decode(encoding), method, stored_size, header_offset)
        )
    return members


def read_data_offset(archive: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Reads the local header, which may differ from the central one."""
    name_length, extra_length = _LOCAL_HEADER.read(
        archive.read_at(_LOCAL_HEADER.fields.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.fields.size + name_length + extra_length


def open_member(archive: pa.NativeFile, member: ZipMember) -> io.BufferedReader:
    """Open a member as a stream, decompressing it on the fly if it is deflated."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} is neither stored nor deflated.")
    stream = archive.get_stream(read_data_offset(archive, member), member.stored_size)
    return io.BufferedReader(
        _InflatingReader(stream) if member.method == DEFLATED else stream, _CHUNK_BYTES
    )


class _InflatingReader(io.RawIOBase):
    def __init__(self, deflated: pa.NativeFile):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            pending = self._inflater.unconsumed_tail or self._deflated.read(
                _CHUNK_BYTES
            )
            if data := self._inflater.decompress(pending, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not pending and not self._inflater.eof:
                raise ArchiveError("A deflated member ends early.")
        return 0


def _locate_central_directory(archive: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, preferring the ZIP64 EOCD record over the standard one."""
    tail_size = min(
        archive.size(),
        _ZIP64_EOCD_LOCATOR.fields.size + _EOCD.fields.size + _MAX_COMMENT_BYTES,
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    # The signature can also appear in the archive comment. The real EOCD is the one whose comment ends at EOF.
    search_end = max(0, len(tail) - _EOCD.fields.size + len(_EOCD.signature))
    while (pos := tail.rfind(_EOCD.signature, 0, search_end)) >= 0:
        size, offset, comment_length = _EOCD.read(tail, pos)
        if pos + _EOCD.fields.size + comment_length == len(tail):
            locator = pos - _ZIP64_EOCD_LOCATOR.fields.size
            if locator < 0 or not tail.startswith(
                _ZIP64_EOCD_LOCATOR.signature, locator
            ):
                return size, offset
            return _ZIP64_EOCD.read(
                archive.read_at(
                    _ZIP64_EOCD.fields.size, *_ZIP64_EOCD_LOCATOR.read(tail, locator)
                )
            )
        search_end = pos
    raise ArchiveError("The file is not a complete ZIP package.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    if _ZIP64_SENTINEL not in values:
        return values
    pos = 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    raise ArchiveError("A member lacks its ZIP64 field.")
