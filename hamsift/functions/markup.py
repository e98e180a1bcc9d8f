"""Plain text extraction from HTML."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hamsift.session import ship_package

_ATTRIBUTES = r"""(?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+"""
_MARKUP = re.compile(
    rf"""
    <(?:
        !-- (?: -?> | .*? (?: --!?> | \Z ) )                    # comment
      | !\[CDATA\[ .*? (?: \]\]> | \Z )                         # marked section
      | (script|style) (?=[\s/>]) {_ATTRIBUTES} (?<!/) >        # element whose content is no text
        .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )
      | /?[a-z] {_ATTRIBUTES} >?                                # start or end tag
      | (?: [!?] | /(?!\Z) ) [^>]*+ >?                          # declaration or instruction
    )
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_HTML_ENTITY = re.compile(r"&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|[0-9A-Za-z]+);?")
_PAGE_BATCH_SIZE = 64


def _decode_entity(escape: re.Match[str]) -> str:
    decimal, hexadecimal = escape.groups()
    if not (decimal or hexadecimal):
        return html.unescape(escape.group())
    digits = (decimal or hexadecimal).lstrip("0") or "0"
    if len(digits) > 8:
        return "\N{REPLACEMENT CHARACTER}"
    code_point = int(digits, 10 if decimal else 16)
    # html.unescape drops control characters that HTML5 preserves.
    return html.unescape(f"&#{code_point};") or chr(code_point)


def strip_markup(page: str) -> str:
    """Extract a page's text in document order, skipping scripts and styles and decoding entities."""
    text_segments = _MARKUP.split(page)[::2]
    return "".join(
        _HTML_ENTITY.sub(_decode_entity, text) if "&" in text else text
        for text in text_segments
    )


def _strip_markup_batch(pages: pa.Array) -> pa.Array:
    """Strip markup in small chunks, since Python strings use up to four bytes per character."""
    text_arrays = []
    for offset in range(0, len(pages) or 1, _PAGE_BATCH_SIZE):
        chunk = pages.slice(offset, _PAGE_BATCH_SIZE).to_pylist()
        text_arrays.append(
            pa.array([page and strip_markup(page) for page in chunk], pa.string())
        )
    return pa.concat_arrays(text_arrays)


def html_text(page: Column) -> Column:
    """Apply ``strip_markup`` to a column, preserving nulls."""
    ship_package(SparkSession.active())
    return F.arrow_udf(_strip_markup_batch, "string")(page)
