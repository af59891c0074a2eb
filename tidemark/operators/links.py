"""Link extraction from page dumps.

Parsing XHTML is the one step Spark's built-in functions cannot express (the
``xpath`` functions fail the whole job on a single ill-formed page and cannot
track nesting depth), so each page is parsed by the standard-library expat
parser inside ``mapInArrow``: Arrow batches in, Arrow batches out, one Python
worker per task. Everything around it - name filtering, URL decoding, link
matching, trimming - stays in JVM expressions.
"""

from __future__ import annotations

import html.parser
import xml.parsers.expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.formats import java_trim
from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)

# Names that are empty or hold one of these characters are not article pages.
FORBIDDEN_NAME_CHARS = "~?|"
# An article link: a relative path whose last segment (without a tilde) ends in .html.
ARTICLE_LINK_PATTERN = r"^\..*/([^~]+)\.html$"
# Pages whose links a task holds at a time; it reads one page's text at a time.
PARSED_PAGES = 256


def is_page_name(name: str = "page", forbidden: str = FORBIDDEN_NAME_CHARS) -> Column:
    """Whether a name is neither empty nor holds a forbidden character."""
    klass = "[" + "".join("\\" + ch for ch in forbidden) + "]"
    return (F.col(name) != F.lit("")) & ~F.col(name).rlike(klass)


def filter_page_names(pages: DataFrame, forbidden: str = FORBIDDEN_NAME_CHARS,
                      name: str = "page") -> DataFrame:
    """Drop pages whose name is empty or contains a forbidden character."""
    return pages.where(is_page_name(name, forbidden))


def scoped_hrefs(doc: str, tag: str = "div", attr: str = "id",
                 value: str = "bodyContent") -> list[str] | None:
    """``href`` values of ``a`` elements inside the scope element, in document order.

    Returns None when ``html`` is not well-formed XML. The scope element is
    found by tag and attribute value, both compared ignoring case; anchors
    nested at any depth inside it count. External entities and DTDs are
    never loaded.
    """
    found: list[str] = []
    depth = 0
    tag_l, value_l = tag.lower(), value.lower()

    def start(name, attrs):
        nonlocal depth
        if depth == 0:
            if name.lower() == tag_l and (attrs.get(attr) or "").lower() == value_l:
                depth = 1
            return
        depth += 1
        if name.lower() == "a":
            href = attrs.get("href")
            if href is not None:
                found.append(href)

    def end(name):
        nonlocal depth
        if depth > 0:
            depth -= 1

    parser = xml.parsers.expat.ParserCreate()
    parser.SetParamEntityParsing(xml.parsers.expat.XML_PARAM_ENTITY_PARSING_NEVER)
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(doc or "", True)
    except xml.parsers.expat.ExpatError:
        return None
    return found


class _LenientScope(html.parser.HTMLParser):
    """Tag-soup version of :func:`scoped_hrefs`: never rejects a page.

    Void elements (``<br>``, ``<img>``...) do not open a level, and an end tag
    closes the innermost open element of that name.
    """

    VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
            "param", "source", "track", "wbr"}

    def __init__(self, tag: str, attr: str, value: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.attr, self.value = tag.lower(), attr, value.lower()
        self.stack: list[tuple[str, bool]] = []
        self.found: list[str] = []

    def _inside(self) -> bool:
        return any(scope for _, scope in self.stack)

    def handle_starttag(self, name, attrs):
        values = dict(attrs)
        if self._inside() and name == "a" and values.get("href") is not None:
            self.found.append(values["href"])
        if name in self.VOID:
            return
        opens = name == self.tag and (values.get(self.attr) or "").lower() == self.value
        self.stack.append((name, opens and not self._inside()))

    def handle_startendtag(self, name, attrs):
        values = dict(attrs)
        if self._inside() and name == "a" and values.get("href") is not None:
            self.found.append(values["href"])

    def handle_endtag(self, name):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == name:
                del self.stack[i:]
                return


def lenient_scoped_hrefs(doc: str, tag: str = "div", attr: str = "id",
                         value: str = "bodyContent") -> list[str]:
    """Anchor targets inside the scope element of possibly ill-formed HTML."""
    parser = _LenientScope(tag, attr, value)
    parser.feed(doc or "")
    parser.close()
    return parser.found


def _parse_batches(batches, keep: list[str], html_col: str, scope: tuple[str, str, str], strict: bool):
    for whole in batches:
        for start in range(0, whole.num_rows, PARSED_PAGES):
            batch = whole.slice(start, PARSED_PAGES)
            hrefs, ok = [], []
            for doc in batch.column(html_col):
                doc = doc.as_py()
                if strict:
                    links = scoped_hrefs(doc, *scope) if doc is not None else None
                else:
                    links = lenient_scoped_hrefs(doc, *scope)
                ok.append(links is not None)
                hrefs.append(links or [])
            cols = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(hrefs, type=pa.list_(pa.string())), pa.array(ok, type=pa.bool_())],
                names=keep + ["hrefs", "well_formed"])


def extract_hrefs(pages: DataFrame, html_col: str = "html",
                  scope: tuple[str, str, str] = ("div", "id", "bodyContent"),
                  strict: bool = True) -> DataFrame:
    """Replace ``html`` by ``hrefs`` (raw anchor targets in scope) and ``well_formed``.

    ``scope`` is (tag, attribute, value) of the element whose anchors count,
    compared ignoring case. With ``strict`` the page must be well-formed XML
    (``well_formed`` is false and ``hrefs`` empty otherwise); without it a
    tag-soup parser reads any page and ``well_formed`` is always true.
    """
    keep = [c for c in pages.columns if c != html_col]
    fields = [f.simpleString() for f in pages.schema.fields if f.name != html_col]
    schema = ", ".join(fields + ["hrefs array<string>", "well_formed boolean"])
    return pages.mapInArrow(lambda it: _parse_batches(it, keep, html_col, scope, strict), schema)


def normalize_links(hrefs, pattern: str = ARTICLE_LINK_PATTERN):
    """Decode each href (raw text if decoding fails), keep pattern matches, return captures.

    Percent-escapes decode as UTF-8 and ``+`` becomes a blank. The capture is
    trimmed; links that trim to nothing are dropped.
    """
    decoded = F.transform(hrefs, lambda h: F.coalesce(F.call_function("try_url_decode", h), h))
    matched = F.filter(decoded, lambda h: h.rlike(pattern))
    names = F.transform(matched, lambda h: java_trim(F.regexp_extract(h, pattern, 1)))
    return F.filter(names, lambda n: n != F.lit(""))


def page_links(parsed: DataFrame) -> DataFrame:
    """Well-formed pages with their article links: ``(page, links)`` plus passthrough columns."""
    return (parsed.where(F.col("well_formed"))
            .withColumn("links", normalize_links(F.col("hrefs")))
            .drop("hrefs", "well_formed"))
