"""Page dumps: record splitting, page validation and link extraction.

A record is ``name:xhtml``; the name ends at the first colon. The name rule
and the ampersand escape are JVM expressions evaluated before anything
reaches Python, and the HTML of a page whose name is rejected is never
shipped to the parser. The XML pass is the only Python on executors: one
``mapInArrow`` over Arrow batches, with one expat parser per page (external
DTDs are never read), which both validates the page and collects the hrefs
of anchors inside the article container in the same walk.
"""

from __future__ import annotations

import sys

from html.parser import HTMLParser
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# The Arrow pass runs this module's functions on executors; shipping them by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters a page name may not contain.
FORBIDDEN_NAME_CHARS = "~?|"

REASON_NO_COLON = "no_colon"
REASON_BAD_NAME = "bad_name"
REASON_NOT_XML = "not_xml"

CONTAINER_TAG = "div"
CONTAINER_ID = "bodycontent"


def split_records(dump: DataFrame, record: str = "record") -> DataFrame:
    """Add ``page`` (text before the first colon, NULL without one) and ``html``."""
    parts = F.split(F.col(record), ":", 2)
    has_colon = F.size(parts) == 2
    return dump.withColumn("page", F.when(has_colon, F.get(parts, 0))).withColumn(
        "html", F.when(has_colon, F.get(parts, 1))
    )


def name_reason(page: Column) -> Column:
    """``no_colon`` for a NULL name, ``bad_name`` for an empty or forbidden one."""
    forbidden = "[" + "".join("\\" + c for c in FORBIDDEN_NAME_CHARS) + "]"
    return F.when(page.isNull(), F.lit(REASON_NO_COLON)).when(
        (page == "") | page.rlike(forbidden), F.lit(REASON_BAD_NAME)
    )


def escape_spaced_ampersands(html: Column) -> Column:
    """Turn every ``&`` with a space on both sides into ``&amp;``."""
    return F.regexp_replace(html, "(?<= )&(?= )", "&amp;")


class _Walk:
    """Collect anchor hrefs below article containers while expat reads a page."""

    __slots__ = ("open", "depth", "hrefs")

    def __init__(self) -> None:
        self.open: list[bool] = []
        self.depth = 0
        self.hrefs: list[str] = []

    def start(self, name: str, attrs: dict[str, str]) -> None:
        lname = name.lower()
        if self.depth and lname == "a" and "href" in attrs:
            self.hrefs.append(attrs["href"])
        is_container = lname == CONTAINER_TAG and attrs.get("id", "").lower() == CONTAINER_ID
        self.open.append(is_container)
        if is_container:
            self.depth += 1

    def end(self, name: str) -> None:
        if self.open.pop():
            self.depth -= 1


class _TextWalk(_Walk):
    """Collect the text below article containers too; tags, comments and undeclared entities separate words."""

    __slots__ = ("text",)

    def __init__(self) -> None:
        super().__init__()
        self.text: list[str] = []

    def characters(self, data: str) -> None:
        if self.depth:
            self.text.append(data)

    def separate(self, *_) -> None:
        self.characters(" ")

    def start(self, name: str, attrs: dict[str, str]) -> None:
        self.separate()
        super().start(name, attrs)

    def end(self, name: str) -> None:
        self.separate()
        super().end(name)


def _walk_page(html: str, with_text: bool) -> _Walk | None:
    parser = expat.ParserCreate()
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    walk = _TextWalk() if with_text else _Walk()
    parser.StartElementHandler = walk.start
    parser.EndElementHandler = walk.end
    if with_text:
        parser.buffer_text = True
        parser.CharacterDataHandler = walk.characters
        parser.CommentHandler = parser.SkippedEntityHandler = walk.separate
    try:
        parser.Parse(html, True)
    except expat.ExpatError:
        return None
    return walk


def strict_links(html: str) -> list[str] | None:
    """Container hrefs of a well-formed XHTML page, or None when it is not XML."""
    walk = _walk_page(html, with_text=False)
    return None if walk is None else walk.hrefs


class _LenientWalk(HTMLParser):
    """Tolerant HTML reading: only container ``div`` nesting is tracked,
    because tags like ``<br>`` and ``<p>`` are often left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.hrefs: list[str] = []

    def _anchor(self, attrs) -> None:
        for key, value in attrs:
            if key == "href" and value is not None:
                self.hrefs.append(value)
                return

    def parse_marked_section(self, i, report=1):
        # Sections such as <![if x]> are skipped up to their end; the standard parser stops at unknown ones.
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag == CONTAINER_TAG:
            if self.depth:
                self.depth += 1
            elif any(k == "id" and (v or "").lower() == CONTAINER_ID for k, v in attrs):
                self.depth = 1
        elif tag == "a" and self.depth:
            self._anchor(attrs)

    def handle_startendtag(self, tag, attrs):
        if tag == "a" and self.depth:
            self._anchor(attrs)

    def handle_endtag(self, tag):
        if tag == CONTAINER_TAG and self.depth:
            self.depth -= 1


def lenient_links(html: str) -> list[str]:
    """Container hrefs read with the tolerant HTML parser; never rejects."""
    walk = _LenientWalk()
    walk.feed(html)
    walk.close()
    return walk.hrefs


_PARSED_FIELDS = [
    pa.field("accepted", pa.bool_()),
    pa.field("reason", pa.string()),
    pa.field("hrefs", pa.list_(pa.string())),
]


def _parse_batches(batches, keys: list[str], lenient: bool, with_text: bool):
    for batch in batches:
        htmls = batch.column("html").to_pylist()
        reasons = batch.column("reason").to_pylist()
        accepted, why, hrefs, texts = [], [], [], []
        for html, reason in zip(htmls, reasons):
            links = text = None
            if reason is None:
                walk = _walk_page(html, with_text)
                if walk is not None:
                    links = walk.hrefs
                    text = "".join(walk.text) if with_text else None
                else:
                    reason = REASON_NOT_XML
                    if lenient:
                        links = lenient_links(html)
            accepted.append(reason is None)
            why.append(reason)
            hrefs.append(links)
            texts.append(text)
        cols = [batch.column(k) for k in keys] + [
            pa.array(accepted, pa.bool_()), pa.array(why, pa.string()),
            pa.array(hrefs, pa.list_(pa.string())),
        ]
        names = keys + ["accepted", "reason", "hrefs"]
        if with_text:
            cols, names = [*cols, pa.array(texts, pa.string())], [*names, "text"]
        yield pa.RecordBatch.from_arrays(cols, names=names)


def parse_pages(
    dump: DataFrame, keys: tuple[str, ...] = ("dump_file", "line_no"), lenient: bool = False, with_text: bool = False
) -> DataFrame:
    """Validate every record and extract its container links in one pass.

    Returns ``(*keys, page, accepted, reason, hrefs)``. ``hrefs`` lists the
    container links of an accepted page in document order. With ``lenient``,
    a page rejected as ``not_xml`` also gets the links read by the tolerant
    HTML parser (it stays rejected). ``with_text`` adds ``text``, all that an
    accepted page says inside its article containers.
    """
    split = split_records(dump)
    reason = name_reason(F.col("page"))
    prepared = split.select(
        *keys, "page", reason.alias("reason"),
        F.when(reason.isNull(), escape_spaced_ampersands(F.col("html"))).alias("html"),
    )
    key_fields = [f for f in prepared.schema.fields if f.name in (*keys, "page")]
    schema = StructType(
        key_fields
        + [
            StructField("accepted", BooleanType(), False),
            StructField("reason", StringType(), True),
            StructField("hrefs", ArrayType(StringType()), True),
        ]
        + [StructField("text", StringType(), True)] * with_text
    )
    names = [*keys, "page"]
    return prepared.mapInArrow(lambda it: _parse_batches(it, names, lenient, with_text), schema)


def container_links(parsed: DataFrame, keys: tuple[str, ...] = ("dump_file", "line_no")) -> DataFrame:
    """One row per container href of an accepted page: ``(*keys, page, position, href)``."""
    return parsed.where("accepted").select(
        *keys, "page", F.posexplode("hrefs").alias("position", "href")
    ).select(*keys, "page", (F.col("position") + 1).cast("int").alias("position"), "href")


def lenient_container_links(parsed: DataFrame, keys: tuple[str, ...] = ("dump_file", "line_no")) -> DataFrame:
    """Container hrefs of pages rejected only for not being XML, read leniently."""
    return parsed.where(F.col("reason") == REASON_NOT_XML).select(
        *keys, "page", F.posexplode("hrefs").alias("position", "href")
    ).select(*keys, "page", (F.col("position") + 1).cast("int").alias("position"), "href")


def link_target(href: Column) -> Column:
    """The page a relative ``.html`` link points to, or NULL when it is not one.

    The href is URL-decoded (``%XX`` as UTF-8, ``+`` as space; the raw text
    when decoding fails). A target must start with ``.``, contain ``/``, end
    with ``.html``, and its last path segment without ``.html`` must be
    non-empty and free of ``~``.
    """
    decoded = F.coalesce(F.try_url_decode(href), href)
    last = F.substring_index(decoded, "/", -1)
    name = F.substring(last, F.lit(1), F.length(last) - 5)
    keep = (
        decoded.startswith(".")
        & decoded.contains("/")
        & decoded.endswith(".html")
        & (F.length(last) > 5)
        & ~name.contains("~")
    )
    return F.when(keep, name)


def link_edges(links: DataFrame) -> DataFrame:
    """Directed link occurrences ``(src, dst)``; duplicates and self-links stay."""
    return links.select(F.col("page").alias("src"), link_target(F.col("href")).alias("dst")).where(
        F.col("dst").isNotNull()
    )
