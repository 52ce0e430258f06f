"""XML markup built from column expressions.

Report elements are assembled with ``concat`` so that rendering stays in the
JVM and in whole-stage code generation. Text and attribute values are escaped
for ``&``, ``<``, ``>`` and both quotes, and for tabs and line breaks, which a
parser would otherwise change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                    ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def as_text(c: Column, kind: str) -> Column:
    """Render a value as element text: dates yyyy-MM-dd, decimals as stored."""
    if kind == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if kind == "decimal":
        return c.cast("string")
    return c


def element(name: str, value: Column) -> Column:
    """<name>value</name>; a NULL value leaves the element out."""
    return F.concat(F.lit(f"<{name}>"), escape(value), F.lit(f"</{name}>"))


def elements(fields: list[tuple[str, Column]]) -> Column:
    """Concatenated child elements in the given order; NULL children are omitted."""
    return F.concat(*[F.coalesce(element(n, v), F.lit("")) for n, v in fields])


def attributes(attrs: list[tuple[str, Column]]) -> Column:
    return F.concat(*[F.concat(F.lit(f' {n}="'), F.coalesce(escape(v), F.lit("")), F.lit('"'))
                      for n, v in attrs])


def open_tag(name: str, attrs: list[tuple[str, Column]] | None = None) -> Column:
    if not attrs:
        return F.lit(f"<{name}>")
    return F.concat(F.lit(f"<{name}"), attributes(attrs), F.lit(">"))


def wrap(name: str, inner: Column, attrs: list[tuple[str, Column]] | None = None) -> Column:
    return F.concat(open_tag(name, attrs), inner, F.lit(f"</{name}>"))
