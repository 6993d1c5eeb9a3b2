"""Parse the header of a CSV file and detect its line ending."""

import csv
import io
import re
from dataclasses import dataclass

from podiumprep.sources.storage import Location

_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?+[\r\n]*+(%b(?:,%b)*+)(\r\n|\n|\r|\Z)"
    % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_PREFIX_SIZES = (2**12, 2**16, 2**20, 2**26)


@dataclass(frozen=True)
class CsvHeader:
    """A file's first non-empty record, its line ending, and the line count through that record."""

    names: tuple[str, ...]
    ending: str
    lines: int


def read_header(file: Location) -> CsvHeader | None:
    """Return the file's header, or ``None`` if the file has no records."""
    for size in _PREFIX_SIZES:
        prefix = file.read_bytes(size)
        match = _HEADER_PATTERN.match(prefix)
        if match and (match.end() < len(prefix) or len(prefix) < size):
            names = next(
                csv.reader(io.StringIO(match[1].decode(errors="replace"), newline="")),
                [],
            )
            line_sep = match[2] or b"\n"
            line_count = prefix.count(line_sep, 0, match.start(2)) + 1
            return (
                CsvHeader(tuple(names), line_sep.decode(), line_count)
                if names
                else None
            )
    raise ValueError(f"The header of {file} does not end")
