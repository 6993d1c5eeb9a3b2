"""HTTP headers as arrays of (``name``, ``value``), with 304 validation and merging per RFC 9111."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from podiumprep.llm.execution import using

# Hop-by-hop headers, and headers that describe the stored payload.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def parse_headers(header_block: Column) -> Column:
    """Parse the headers after a message's start line, preserving order and lowercasing names."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(trim(name)).alias("name"), value.alias("value"))

    lines = split(regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if absent."""
    return get(_filter_headers(headers, name), 0)["value"]


def validators_match(stored_headers: Column, new_headers: Column) -> Column:
    """Return whether a 304's validators match a stored response, or null if undetermined.

    The 304's ETag takes precedence: a strong ETag must equal the stored one, and a weak ETag must
    equal it ignoring the ``W/`` prefix. Without an ETag, the Last-Modified values must be equal. A
    304 without validators matches only a response that also has none.
    """
    etag = get_header(new_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    date = get_header(new_headers, "last-modified")
    stored_date = get_header(stored_headers, "last-modified")
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        concat(lit("W/"), stored_etag)
    )
    return (
        when(etag.isNotNull(), etag_matches)
        .when(date.isNotNull(), date.eqNullSafe(stored_date))
        .when(stored_etag.isNull() & stored_date.isNull(), True)
    )


def merged(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert a 304's updatable headers into the stored ones, replacing all with the same name."""
    connection_options = split(
        lower(array_join(_filter_headers(new_headers, "connection")["value"], ",")),
        r"\s*,\s*",
    )

    def filter_updatable(hop_by_hop: Column) -> Column:
        excluded_names = concat(hop_by_hop, lit(list(_NON_UPDATABLE_HEADERS)))
        return F.filter(
            new_headers, lambda header: ~array_contains(excluded_names, header["name"])
        )

    def upsert(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda header: ~array_contains(updates["name"], header["name"]),
        )
        return concat(unchanged, updates)

    return using(using(connection_options, filter_updatable), upsert)


def _filter_headers(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)
