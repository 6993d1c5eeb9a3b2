"""Reading WARC files and resolving "not modified" revisit records to their original content."""

from podiumprep.llm.warc.records import parse_records, read_warc
from podiumprep.llm.warc.revisits import resolve_revisits

__all__ = ["parse_records", "read_warc", "resolve_revisits"]
