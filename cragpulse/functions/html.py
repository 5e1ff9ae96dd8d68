"""Regular-expression readers for the vendor pages, and URL resolution.

The pages are small and machine-generated, so a few anchored JVM regexes
read them without a DOM. Comments and script contents are removed before
element lookups (they are not part of the document tree), attribute values
may use either quote style, and attributes may come in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and script elements; an unterminated one runs to the end of the page.
_HIDDEN_RE = r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"

# Opening div tag whose class attribute lists the pointer-image class.
_POINTER_DIV_RE = (
    r"(?is)<div\b(?=[^>]*?\sclass\s*=\s*(?:"
    r"\"(?:[^\"]*\s)?pointer-image(?:\s[^\"]*)?\""
    r"|'(?:[^']*\s)?pointer-image(?:\s[^']*)?'"
    r"|pointer-image(?=[\s/>])))[^>]*>"
)
_STYLE_ATTR_RE = r"(?is)\sstyle\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
_LEFT_PCT_RE = r"left: (\d+)%"
_WIDTH_PCT_RE = r"width: (\d+(?:\.\d+)?)%"
_MARGIN_RE = r"style=\"margin-left:(\d+(?:\.\d+)?)%\""
_IFRAME_TAG_RE = r"(?is)<iframe\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*>"
_SRC_ATTR_RE = r"(?is)\ssrc\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_COUNTER_RE = r"<span data-value=\"(\d*)\""
_METER_TAG_RE = r"(?is)<meter\b(?=[^>]*\sclass\s*=\s*[\"'](?:[^\"'>]*\s)?hall-load[\s\"'])[^>]*>"
# What opens a hall's part of the shared board; it runs to the next hall.
_HALL_START_RE = r"<div class=[\"']sys-hall-title[\"']>"


def visible_markup(body: Column) -> Column:
    """The page without comments and script contents."""
    return F.regexp_replace(body, _HIDDEN_RE, "")


def _first(text: Column, pattern: str, group: int = 1) -> Column:
    """First match of a group, or null when the pattern does not occur."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def _first_number(text: Column, pattern: str, sign: str) -> Column:
    """First number that a pattern finds; only texts that hold its fixed part ``sign`` are searched with it."""
    return F.when(F.contains(text, F.lit(sign)), F.regexp_extract(text, pattern, 1)).try_cast("double")


def pointer_tag(visible: Column) -> Column:
    """The first opening div tag whose classes include pointer-image."""
    return _first(visible, _POINTER_DIV_RE, 0)


def style_attribute(tag: Column) -> Column:
    """The value of a tag's style attribute, in either quote style."""
    return F.when(
        tag.rlike(_STYLE_ATTR_RE),
        F.concat(F.regexp_extract(tag, _STYLE_ATTR_RE, 1), F.regexp_extract(tag, _STYLE_ATTR_RE, 2)),
    )


def first_left(body: Column) -> Column:
    """N of the first ``left: N%`` anywhere in the body."""
    return _first_number(body, _LEFT_PCT_RE, "left: ")


def first_width(body: Column) -> Column:
    """N of the first ``width: N%`` with N a plain number."""
    return _first_number(body, _WIDTH_PCT_RE, "width: ")


def margin_left(body: Column) -> Column:
    """N of the first ``style="margin-left:N%"``, as a double."""
    return _first_number(body, _MARGIN_RE, "margin-left:")


def iframe_src(visible: Column) -> Column:
    """The src of the first iframe element of visible markup; null when there is no iframe or it has none."""
    tag = F.regexp_extract(visible, _IFRAME_TAG_RE, 0)
    link = F.concat(*[F.regexp_extract(tag, _SRC_ATTR_RE, g) for g in (1, 2, 3)])
    return F.when(tag.rlike(_SRC_ATTR_RE), F.replace(link, F.lit("&amp;"), F.lit("&")))


def counter_values(body: Column) -> Column:
    """The D of every ``<span data-value="D">``, in page order."""
    return F.regexp_extract_all(body, F.lit(_COUNTER_RE), 1)


def hall_meter(body: Column) -> Column:
    """Percentage that a page's hall-load meter shows, value of max; null without one or with a max of 0."""
    tag = _first(visible_markup(body), _METER_TAG_RE, 0)
    value, full = (
        _first(tag, rf"(?is)\s{name}\s*=\s*[\"']?\s*(\d+(?:\.\d+)?)").try_cast("double") for name in ("value", "max"))
    return F.try_divide(value * 100, full)


def _labelled_percent(block: Column, label: str) -> Column:
    """The digits that end right before the first '%' after a label, as a double."""
    after = F.get(F.split(block, label, 2), 1)
    return F.regexp_extract(F.substring_index(after, "%", 1), r"\d*$", 0).try_cast("double")


def board_halls(body: Column) -> Column:
    """Array of (pos, title, klettern, bouldern) structs in page order.

    The page is cut where halls begin and each part is read on its own. Titles
    have every ``KB `` removed; a percentage without digits is null. A part
    that lacks one of the labels is no hall.
    """
    parts = F.split(body, _HALL_START_RE)
    blocks = F.filter(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda b: F.contains(b, F.lit("Klettern:")) & F.contains(b, F.lit("Bouldern:")),
    )
    return F.transform(
        blocks,
        lambda b, i: F.struct(
            i.alias("pos"),
            F.replace(F.substring_index(b, "</div>", 1), F.lit("KB "), F.lit("")).alias("title"),
            _labelled_percent(b, "Klettern:").alias("klettern"),
            _labelled_percent(b, "Bouldern:").alias("bouldern"),
        ),
    )


# --- URL resolution (RFC 3986, section 5.2) ----------------------------------

_SCHEME_RE = r"^([a-zA-Z][a-zA-Z0-9+.-]*):"
_AUTHORITY_RE = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"
_PATH_AFTER_AUTHORITY_RE = r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)"
_PATH_RE = r"^([^?#]*)"
_QUERY_FRAGMENT_RE = r"^[^?#]*(.*)$"


def remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments of an absolute path."""
    segments = F.slice(F.split(path, "/"), 2, F.greatest(F.size(F.split(path, "/")) - 1, F.lit(1)))
    stack = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    trailing = F.element_at(F.split(path, "/"), -1).isin(".", "..")
    return F.concat(
        F.lit("/"), F.array_join(stack, "/"), F.when(trailing & (F.size(stack) > 0), F.lit("/")).otherwise(F.lit(""))
    )


def resolve_url(base: Column, ref: Column) -> Column:
    """Resolve a link found on the page ``base`` to an absolute URL."""
    scheme = F.regexp_extract(base, _SCHEME_RE, 1)
    authority = F.regexp_extract(base, _AUTHORITY_RE, 1)
    base_path = F.regexp_extract(base, _PATH_AFTER_AUTHORITY_RE, 1)
    base_no_tail = F.regexp_extract(base, r"^([^?#]*)", 1)
    base_query = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)?", 1)
    origin = F.concat(scheme, F.lit("://"), authority)

    ref_path = F.regexp_extract(ref, _PATH_RE, 1)
    ref_tail = F.regexp_extract(ref, _QUERY_FRAGMENT_RE, 1)

    ref_scheme = F.regexp_extract(ref, _SCHEME_RE, 1)
    ref_origin = F.concat(ref_scheme, F.lit("://"), F.regexp_extract(ref, _AUTHORITY_RE, 1))
    ref_abs_path = F.regexp_extract(ref, _PATH_AFTER_AUTHORITY_RE, 1)

    net_authority = F.regexp_extract(ref, r"^//([^/?#]*)", 1)
    net_path = F.regexp_extract(ref, r"^//[^/?#]*([^?#]*)", 1)

    def with_path(prefix: Column, path: Column) -> Column:
        clean = F.when(path == "", F.lit("")).otherwise(remove_dot_segments(path))
        return F.concat(prefix, clean, ref_tail)

    merged_dir = F.when((authority != "") & (base_path == ""), F.lit("/")).otherwise(
        F.regexp_replace(base_path, r"[^/]*$", "")
    )
    return (
        F.when(ref.isNull(), F.lit(None).cast("string"))
        .when(ref.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), with_path(ref_origin, ref_abs_path))
        .when(ref.startswith("//"), with_path(F.concat(scheme, F.lit("://"), net_authority), net_path))
        .when(ref_path == "",
              F.concat(base_no_tail,
                       F.when(ref_tail.startswith("?"), F.lit("")).otherwise(base_query),
                       ref_tail))
        .when(ref_path.startswith("/"), with_path(origin, ref_path))
        .otherwise(with_path(origin, F.concat(merged_dir, ref_path)))
    )
