"""URL parsing and normalization. A URL that is null or has no ``://`` yields an empty host and path."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.llm.corpus import null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid)="


def extract_host(url: ColumnOrName) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: ColumnOrName) -> Column:
    """Return the normalized URL, or null if it has no host.

    Strips the scheme, user info, default port, fragment and tracking parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?$", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    parameters = F.split(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&"
    )
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    return F.when(
        host != "", F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    )
