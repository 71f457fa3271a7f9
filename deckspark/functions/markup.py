"""HTML element extraction using Spark's regular expression functions.

Pages stay in the JVM; only the short extracted strings are sent to Python for entity decoding.
Possessive quantifiers avoid backtracking and recursion on long pages.
"""

import html
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substr,
    when,
)

MAX_TABLE_DEPTH = 8

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_END = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE})*+>"
_TAG_NAME = r"[A-Za-z][^\s/>]*+"
_COMMENT_OR_SCRIPT = (
    r"(?s)<(?:!--.*?(?:-->|\z)|(?i:script)(?=[\s>]).*?(?:</(?i:script)\s*>|\z))"
)


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a regex matching from the end of a tag name to the start of ``attribute``'s value."""
    target = rf"(?i:{attribute})\s*+=\s*+"
    return rf"(?:[\s/]*+(?!{target})[^\s/>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)*+[\s/]*+{target}"


def _until_tag_pattern(tag: str) -> str:
    """Build a regex matching up to the next tag whose name, with any leading slash, fits ``tag``."""
    return rf"(?:[^<]++|<(?!(?i:{tag})[\s>]))*+"


def _nested_table_pattern(max_depth: int) -> str:
    """Build a regex matching a whole table with up to ``max_depth`` levels, including itself."""
    inner = f"|{_nested_table_pattern(max_depth - 1)}" if max_depth > 1 else ""
    return (
        rf"<(?i:table)[\s>](?:[^<]++|<(?!(?i:/?table)[\s>]){inner})*+</(?i:table)[\s>]"
    )


def _start_tag_pattern(tag: str, class_regex: str) -> str:
    return rf"<{tag}(?=\s){_attribute_prefix_pattern('class')}(?={class_regex}){_ATTRIBUTE_VALUE}{_TAG_END}"


# Capture groups: (1) the rest of the start tag, (2) the link content.
_LINK = rf"<[aA](?=[\s>])({_TAG_END})({_until_tag_pattern('/a')})</[aA][\s>]"


def has_class_pattern(pattern: str) -> str:
    """Build a regex for a class attribute value in which any class matches ``pattern``."""
    return rf"""(?:"(?:[^"\s]*+\s)*?|'(?:[^'\s]*+\s)*?|){pattern}[\s"'>]"""


def exact_class_pattern(value: str) -> str:
    """Build a regex for a class attribute value that is exactly ``value``."""
    return f"\"{value}\"|'{value}'"


def strip_comments_and_scripts(page: Column) -> Column:
    """Remove HTML comments and script elements from a page."""
    # Most pages have neither, and a substring check is much cheaper than a regex search.
    may_match = reduce(or_, map(page.contains, ("<!--", "<sc", "<sC", "<S")))
    return when(may_match, regexp_replace(page, _COMMENT_OR_SCRIPT, "")).otherwise(page)


def without_tags(fragment: Column) -> Column:
    """Strip the tags from an HTML fragment, leaving entities encoded."""
    stripped = regexp_replace(fragment, rf"</?{_TAG_NAME}{_TAG_END}", "")
    return when(fragment.contains("<"), stripped).otherwise(fragment)


def extract_link_content(fragment: Column) -> Column:
    """Return the inner HTML of a fragment's first link, or an empty string if there is none."""
    return regexp_extract(fragment, _LINK, 2)


def extract_table_cells(page: Column, class_pattern: str) -> tuple[Column, Column]:
    """Extract the cells with a class matching ``class_pattern``, in document order.

    The pattern must have one capture group. Returns two parallel arrays: the captured values and
    the cell contents.

    A cell ends at its end tag, the next cell or the end of its row. Nested tables, up to
    ``MAX_TABLE_DEPTH`` levels deep, don't end the enclosing cell, and their matching cells are
    extracted too.
    """
    start_tag = _start_tag_pattern("(?i:td)", has_class_pattern(class_pattern))
    nested_table = _nested_table_pattern(MAX_TABLE_DEPTH)
    content = rf"(?:[^<]++|{nested_table}|<(?!(?i:/?t[dhr]|/table)[\s>]))*+"
    cell_pattern = lit(rf"{start_tag}(?=({content})<)")
    return regexp_extract_all(page, cell_pattern, 1), regexp_extract_all(
        page, cell_pattern, 2
    )


def extract_element_through_link(page: Column, class_regex: str) -> Column:
    """Extract from the first element matching ``class_regex`` through the next link, else empty."""
    return regexp_extract(
        page,
        rf"{_start_tag_pattern(_TAG_NAME, class_regex)}{_until_tag_pattern('a')}{_LINK}",
        0,
    )


def extract_enclosed_link(fragment: Column) -> Column:
    """Return ``[text, href]`` of the link that ends an ``extract_element_through_link`` fragment.

    Both are empty if the element closes before the link starts.
    """
    before_link = regexp_extract(fragment, rf"\A<{_until_tag_pattern('a')}", 0)
    tags = regexp_extract_all(before_link, lit(rf"<(/?{_TAG_NAME}){_TAG_END}"), 1)
    root_tag_pattern = concat(lit(r"(?i)\A/?\Q"), get(tags, 0), lit(r"\E\z"))
    matching_tags = F.filter(
        tags, lambda tag, index: (index > 0) & rlike(tag, root_tag_pattern)
    )
    depth = aggregate(
        matching_tags,
        lit(1),
        lambda open_tags, tag: when(open_tags == 0, 0)
        .when(tag.startswith("/"), open_tags - 1)
        .otherwise(open_tags + 1),
    )
    link = substr(fragment, length(before_link) + 1)
    href_pattern = rf"""\A<[aA]{_attribute_prefix_pattern("href")}["']?((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    text_and_href = array(
        without_tags(extract_link_content(link)), regexp_extract(link, href_pattern, 1)
    )
    return when(depth > 0, text_and_href).otherwise(array(lit(""), lit("")))


def decode_entities(texts: Column) -> Column:
    """Decode named and numeric HTML entities, one level only, in each string of a non-null array."""

    @arrow_udf("array<string>")
    def decode(batch: pa.Array) -> pa.Array:
        dict_array = pc.dictionary_encode(batch.values)
        decoded = [html.unescape(text) for text in dict_array.dictionary.to_pylist()]
        values = pa.array(decoded, batch.type.value_type).take(dict_array.indices)
        return pa.ListArray.from_arrays(batch.offsets, values)

    return decode(texts)
