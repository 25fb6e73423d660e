"""URL and HTML parsing helpers. Column expressions return null for null input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.arrays import list_sums, ranges, to_lists

# Capture groups: host, port, path and query. Matches any string, so malformed URLs can still be indexed.
_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"

_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][\w-]*)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z][\w-]*)""",
)

# These patterns target Arrow's regex engine, which runs in linear time on any input.
_MAIN_CONTENT_PATTERN = r"(?is)<(?:article|main)\b[^<>]*>|</(?:article|main)\s*>"
_HIDDEN_ELEMENT_PATTERN = "|".join(
    rf"<{tag}\b.*?(?:</{tag}\s*>|\z)" for tag in ("script", "style", "nav")
)
_NON_CONTENT_PATTERN = (
    rf"(?is){_HIDDEN_ELEMENT_PATTERN}|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def extract_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, _URL_PATTERN, 1))


def url_key(url: Column) -> Column:
    """Canonicalize a URL to the SURT form used by web archives: ``org,example,blog)/path?a=1&b=2``.

    Case, scheme, user info, ``www.``, default port, fragment and query parameter order are ignored.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(
            F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def extract_declared_language(html: Column) -> Column:
    """Return the root element's language tag, falling back to a meta element, or null if neither declares one."""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _LANGUAGE_PATTERNS
        )
    )


def extract_visible_text(pages: pa.Array) -> pa.Array:
    """Extract each page's article or main content, falling back to the whole page.

    Tags, entities, comments, scripts, styles and navigation are stripped.
    """
    parts = pc.split_pattern_regex(pages, _MAIN_CONTENT_PATTERN)
    counts = pc.list_value_length(parts).fill_null(0).to_numpy()
    part_index = ranges(0, counts)
    part_count = np.repeat(counts, counts)
    is_content = (part_count < 3) | ((part_index > 0) & (part_index < part_count - 1))
    content = pc.binary_join(
        to_lists(parts.flatten().filter(is_content), list_sums(is_content, counts)), " "
    )
    return pc.replace_substring_regex(content, _NON_CONTENT_PATTERN, " ")
