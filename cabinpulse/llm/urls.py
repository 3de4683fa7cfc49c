"""Column expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
)

from cabinpulse.llm.expressions import ascii_lower

_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETERS = ("utm_[a-z]+", "ref", "fbclid", "gclid", "msclkid")


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    return ascii_lower(_extract_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty if the URL is null or lacks ``://``."""
    return _extract_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, duplicate and trailing
    slashes, and ``index.html``. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/\.?(?=/)|/(?:index\.html?)?\z", "")
    ignore_pattern = rf"^(?:\z|(?i:{'|'.join(_TRACKING_PARAMETERS)})=)"
    params = sort_array(
        F.filter(
            split(_extract_part(url, 3), "&"),
            lambda param: ~param.rlike(ignore_pattern),
        )
    )
    query = nullif(array_join(params, "&"), lit(""))
    return when(extract_host(url) != "", concat_ws("?", concat(host, path), query))


def _extract_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _PARTS, group_index)
