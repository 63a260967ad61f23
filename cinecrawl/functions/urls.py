"""URL rules: host, page kind, page key, allowed host, ids in links, genre labels.

All are native Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinecrawl.site import DEFAULT_SITE, Site

# A title id in a path: tt and digits, ending at '/' or the end of the path.
TITLE_ID_IN_PATH = r"/title/(tt[0-9]+)(?:/|$)"
# A person id in a path: nm and at least seven digits, ending at '/' or the end of the path.
PERSON_ID_IN_PATH = r"/name/(nm[0-9]{7,})(?:/|$)"
# A title id in a link: ends at '/', '?', '#' or the end of the link.
TITLE_ID_IN_HREF = r"/title/(tt[0-9]+)(?=[/?#]|$)"
# A person id in a link: nm and at least seven digits after /name/.
PERSON_ID_IN_HREF = r"/name/(nm[0-9]{7,})"
LISTING_PATH_PREFIX = "/search/title/"

KINDS = ("listing", "title", "person", "other")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url) -> Column:
    """Lower-cased host; NULL when the URL does not parse."""
    return F.lower(F.try_parse_url(_col(url), F.lit("HOST")))


def url_path(url) -> Column:
    return F.try_parse_url(_col(url), F.lit("PATH"))


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def title_id_of_path(path) -> Column:
    return _extract_or_null(_col(path), TITLE_ID_IN_PATH)


def person_id_of_path(path) -> Column:
    return _extract_or_null(_col(path), PERSON_ID_IN_PATH)


def title_id_of_href(href) -> Column:
    return _extract_or_null(_col(href), TITLE_ID_IN_HREF)


def person_id_of_href(href) -> Column:
    return _extract_or_null(_col(href), PERSON_ID_IN_HREF)


def page_kind(url) -> Column:
    """'listing', 'title', 'person' or 'other', told by the URL path."""
    path = url_path(url)
    return (
        F.when(path.startswith(LISTING_PATH_PREFIX), F.lit("listing"))
        .when(title_id_of_path(path).isNotNull(), F.lit("title"))
        .when(person_id_of_path(path).isNotNull(), F.lit("person"))
        .otherwise(F.lit("other"))
    )


def page_key(url, kind) -> Column:
    """The id for title and person pages; otherwise the URL without its fragment."""
    url, kind = _col(url), _col(kind)
    path = url_path(url)
    return (
        F.when(kind == "title", title_id_of_path(path))
        .when(kind == "person", person_id_of_path(path))
        .otherwise(F.substring_index(url, "#", 1))
    )


def is_allowed_host(host, site: Site = DEFAULT_SITE) -> Column:
    """The site's host or any subdomain of it; false for a missing host."""
    host = _col(host)
    return F.coalesce(
        (host == F.lit(site.host)) | host.endswith("." + site.host), F.lit(False)
    )


def absolute_url(href, site: Site = DEFAULT_SITE) -> Column:
    href = _col(href)
    return F.when(href.startswith("/"), F.concat(F.lit(site.base_url), href)).otherwise(href)


def genre_label(listing_url) -> Column:
    """The decoded ``genres`` query value with the first letter of each hyphen- or space-separated word raised."""
    raw = F.try_parse_url(_col(listing_url), F.lit("QUERY"), F.lit("genres"))
    words = F.split(F.coalesce(F.try_url_decode(raw), raw), "(?<=[- ])")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substr(w, F.lit(2)))), "")
