"""URL canonicalization, so that equivalent URLs compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

_URL_PARTS_PATTERN = (
    r"^<?([A-Za-z][A-Za-z0-9+.-]*://)([^/?#@>]*@)?([^/?#>]*)([^?#>]*)\??([^#>]*)"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
_TRACKING_PARAMETER_PATTERN = r"^(?i)(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonicalize_url(url: Column) -> Column:
    """Return the URL in canonical form, or null if it has no scheme.

    The scheme and host are lowercased. Angle brackets, default ports, the fragment and tracking
    parameters are removed. The remaining query parameters are sorted, and an empty path becomes a
    slash. Paths are otherwise unchanged, since a server may treat any two paths as distinct.
    """
    scheme, userinfo, host, path, query = (
        regexp_extract(trim(url), _URL_PARTS_PATTERN, group) for group in range(1, 6)
    )
    origin = regexp_replace(
        concat(lower(scheme), userinfo, lower(host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    sorted_query = regexp_replace(
        array_join(sort_array(query_params), "&"), "^(?=.)", "?"
    )
    return when(
        scheme != "", concat(origin, regexp_replace(path, "^$", "/"), sorted_query)
    )
