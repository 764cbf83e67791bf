"""Parts of URLs and the links in a page's markup, as built-in expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsentry.llm.frames import let

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Query parameters that say where a visitor came from, and nothing about the page.
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*&?"

# Comments and scripts match first, so that tags inside them are passed over.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?is)^link.*\srel\s*=\s*+["']?\s*canonical\b"""
_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']*)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^\s"']*)"""


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """From the host to the next ``?`` or ``#``; empty for null and without ``://``."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Host, path and query: what a server is asked for. Null for a URL without a host."""
    rooted = F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(host(url), F.lit("")), rooted, _extract_url_part(url, 3))


def normalise_address(address: Column) -> Column:
    """Where sites redirect an address by convention.

    That is without a leading ``www.`` or ``m.``, tracking parameters, and a final slash or
    ``index.html``.
    """
    bare = F.regexp_replace(address, r"^(?:www|m)\.(?=[^/.]+\.)", "")
    untracked = F.regexp_replace(
        F.regexp_replace(bare, _TRACKING_PARAMS, ""), r"[?&]\z", ""
    )
    unnamed = F.regexp_replace(untracked, r"^([^?]*/)index\.html?(?=\?|\z)", "$1")
    return F.regexp_replace(unnamed, r"^([^/]*/[^?]+)/(?=\?|\z)", "$1")


def extract_redirect_targets(html: Column) -> Column:
    """The references in a page's canonical links and refresh redirects, as they are written."""

    def target(tag: Column) -> Column:
        found = F.when(tag.rlike(_CANONICAL), F.regexp_extract(tag, _HREF, 1))
        found = found.when(tag.rlike(_REFRESH), F.regexp_extract(tag, _REFRESH_URL, 1))
        return F.replace(found, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAG), 1)
    return F.array_distinct(
        F.filter(F.transform(tags, target), lambda found: found != "")
    )


def resolve_reference(reference: Column, base: Column) -> Column:
    """The URL that a ``reference`` in the page at ``base`` stands for (RFC 3986, section 5)."""
    scheme = F.substring_index(base, "://", 1)
    origin = F.concat(scheme, F.lit("://"), host(base))
    own_path = F.regexp_extract(reference, r"^[^?#]*", 0)
    rest = F.regexp_replace(reference, r"^[^?#]+", "")
    folder = F.regexp_extract(
        F.concat(F.lit("/"), F.substr(path(base), F.lit(2))), r"(?s)^.*/", 0
    )
    full_path = F.when(own_path.startswith("/"), own_path).otherwise(
        F.concat(folder, own_path)
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .when(reference.startswith("?"), F.concat(origin, path(base), reference))
        .when(own_path == "", base)
        .otherwise(F.concat(origin, _remove_dot_segments(full_path), rest))
    )


def _remove_dot_segments(rooted: Column) -> Column:
    """A name enters a level and ``..`` leaves it, so a name stays if it is its level's last step.

    Sorting the steps by level spares a walk that would copy the path at each of them.
    """

    def entering(step: Column, names_before: Column) -> Column:
        return step.withField("level", 2 * names_before + 1 - step["at"])

    def leaving(step: Column, ups_before: Column) -> Column:
        return step.withField("level", step["at"] - 2 * ups_before)

    def last_of_each_level(steps: Column) -> Column:
        return F.filter(
            steps, lambda step, at: ~step.level.eqNullSafe(F.get(steps, at + 1).level)
        )

    closed = F.regexp_replace(rooted, r"(/\.\.?)\z", "$1/")
    steps = F.transform(
        F.array_remove(F.split(F.substr(closed, F.lit(2)), "/"), "."),
        lambda text, at: F.struct(
            F.lit(0).alias("level"), at.alias("at"), text.alias("text")
        ),
    )
    names = F.transform(F.filter(steps, lambda step: step["text"] != ".."), entering)
    ups = F.transform(F.filter(steps, lambda step: step["text"] == ".."), leaving)
    last = let(F.sort_array(F.concat(names, ups)), last_of_each_level)
    return F.concat(F.lit("/"), F.array_join(F.array_remove(last["text"], ".."), "/"))
