"""Main text of web pages by a maximum-scoring stretch of words and tags.

A page is read as a row of words and tags.  Each word scores one point; each
tag costs as much as main text is unlikely to run on across it, learned from
pages that mark their main text with an ``article`` or ``main`` element.  One
linear scan finds the stretch with the largest sum; its words are the main
text.  Elements that never hold main text, such as menus, forms and adverts,
are passed over, so text on both sides of one can still be joined.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labelled pages that tag costs are learned from.
LABELLED_PAGES = 1_000
# Words that a tag costs for each power of e by which it is seen more often
# outside main text than inside.
WORDS_PER_LOG_ODDS = 12.0
LEAST_COST = 0.01

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_LABEL = ("article", "main")
# Elements, and words in the class, id or role of others, that mark what is
# not main text; those for headers count outside the labelled element only.
_PASSED = {"nav", "aside", "footer", "form", "button", "menu", "dialog"}
_PASSED_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " complementary contentinfo disqus footer modal nav navbar navigation newsletter popup promo sidebar sponsored"
    " toolbar widget".split()
)
# Words that name topics as often as page parts: they count only where nothing
# but such words makes up the name, and not if most of the text is under them.
_UNSURE_WORDS = set(
    "alert bar block box button buttons container cookie cookies consent disclaimer form icons links list menu message"
    " notice notices posts related replies search section share sharing signup social subscribe wrapper".split()
)
_UNSURE_ALONE = _UNSURE_WORDS - set("bar block box container list message posts section wrapper".split())
_HEADER_WORDS = {"header", "masthead"}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that stand inside a line of text; all others end a block.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open paragraph.
_AFTER_PARAGRAPH = _HEADINGS | set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header"
    " hgroup hr main menu nav ol p pre search section summary table ul".split()
)
# Start tags that end an open element of their kind, and where that is looked for.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
_CELLS = {"td", "th", "caption"}


def _marks(attributes: str, heading: bool) -> set[str]:
    """What the names of an element say: ``sure``, ``unsure`` or ``header``.

    The id of a heading is an anchor made from its words and says nothing.
    """
    found = set()
    for m in _NAMES.finditer(attributes):
        if heading and m[1].lower() == "id":
            continue
        for name in (m[2] or m[3] or m[4] or "").lower().split():
            words = [w for w in re.split(r"[-_]+", name) if w]
            if not _PASSED_WORDS.isdisjoint(words):
                found.add("sure")
            if not _HEADER_WORDS.isdisjoint(words):
                found.add("header")
            if not _UNSURE_ALONE.isdisjoint(words) and _UNSURE_WORDS.issuperset(words):
                found.add("unsure")
    return found


def _end_last(opened: list[str], names: set[str], within: set[str]) -> None:
    """End the innermost open element of ``names``, with all inside it, unless
    one of ``within`` lies between."""
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] in names:
            del opened[i:]
            return
        if opened[i] in within:
            return


def _end_by(opened: list[str], name: str, closing: bool) -> None:
    """End the open elements that a tag ends, as browsers do."""
    if not closing:
        if name in _AFTER_PARAGRAPH:
            _end_last(opened, {"p"}, _CELLS | {"button", "table"})
        if name in _SIBLINGS:
            _end_last(opened, *_SIBLINGS[name])
    elif name in _INLINE:
        _end_last(opened, {name}, _AFTER_PARAGRAPH | _CELLS | {"li"})
    elif name in ("table", "tr", "tbody", "thead", "tfoot", *_CELLS):
        _end_last(opened, {name}, {"table"} - {name})
    else:
        _end_last(opened, {name}, _CELLS)


def page_tokens(page: str, unsure: bool = True) -> Iterator[tuple[str, str, bool]]:
    """Texts and tags of a page in order: (tag or "", text, in a label).

    Tags are lower-case names, with ``/`` before closing ones.  Comments are
    left out.  ``passed`` stands for an element that is not main text, and
    ``unsure`` for one whose names are no sure sign, passed over only if
    ``unsure`` is set.
    """
    at, labelled = 0, False
    passed, sign = -1, "passed"  # how many elements hold the one passed over, and what stands for it
    opened: list[str] = []
    for m in _TOKEN.finditer(page):
        inside = "article" in opened or "main" in opened
        if passed < 0 and m.start() > at:
            yield "", page[at : m.start()], inside
        at = m.end()
        if not m[3]:
            if m[1] and passed < 0:
                yield "passed", "", inside
            continue
        closing, name = bool(m[2]), m[3].lower()
        _end_by(opened, name, closing)
        if not closing and name in _LABEL and not labelled and passed >= 0:
            del opened[passed:]  # an element left open ends where main text begins
        if 0 <= passed and len(opened) <= passed:
            passed = -1
            yield sign, "", "article" in opened or "main" in opened
            if closing:
                continue
        if not closing and name not in _VOID:
            opened.append(name)
        if passed >= 0:
            continue
        if not closing and name not in _VOID and name not in ("html", "body"):
            marks = _marks(m[4], name in _HEADINGS) if "=" in m[4] else set()
            if name == "header":
                marks.add("header")
            first = name in _LABEL and not labelled
            outside = name not in _LABEL and not inside
            sure = name in _PASSED or "sure" in marks or outside and "header" in marks
            if not first and (sure or unsure and "unsure" in marks):
                passed, sign = len(opened) - 1, "passed" if sure else "unsure"
                continue
        if name in _LABEL:
            labelled = True
            yield ("/" if closing else "") + name, "", False
            continue
        yield ("/" if closing else "") + name, "", inside
    if passed < 0 and at < len(page):
        yield "", page[at:], "article" in opened or "main" in opened


def tag_places(page: str) -> Counter[tuple[str, bool]]:
    """How often each tag of a page stands inside and outside its main text."""
    return Counter((tag, inside) for tag, _, inside in page_tokens(page) if tag)


def tag_costs(places: dict[tuple[str, bool], int]) -> dict[str, float]:
    """What each tag costs, in words; tags seen mostly in main text cost little."""
    costs = {}
    for tag in {tag for tag, _ in places} - {"passed", "unsure"}:
        odds = log((places.get((tag, False), 0) + 1) / (places.get((tag, True), 0) + 1))
        costs[tag] = max(LEAST_COST, WORDS_PER_LOG_ODDS * odds)
    return costs


def best_text(page: str, costs: dict[str, float]) -> str:
    """The main text of ``page``.

    Elements whose names are no sure sign are left out, unless that loses
    more than half of the text: then they hold the main text.
    """
    tokens = list(page_tokens(page))
    text = _best_stretch(tokens, costs)
    if not any(tag == "unsure" for tag, _, _ in tokens):
        return text
    whole = _best_stretch(page_tokens(page, unsure=False), costs)
    return text if 2 * len(text) >= len(whole) else whole


def _best_stretch(tokens: Iterable[tuple[str, str, bool]], costs: dict[str, float]) -> str:
    """The words of the stretch of ``tokens`` with the largest score."""
    parts: list[str] = []
    score, begin, best, span = 0.0, 0, 0.0, (0, 0)
    for tag, text, _ in tokens:
        if tag:
            score -= costs.get(tag, LEAST_COST)
            if tag.lstrip("/") not in _INLINE:
                parts.append(" ")
        else:
            parts.append(text)
            score += len(text.split())
        if score <= 0:
            score, begin = 0.0, len(parts)
        elif score > best:
            best, span = score, (begin, len(parts))
    return " ".join(markup.unescape("".join(parts[span[0] : span[1]])).split())


def learn_tag_costs(pages: DataFrame, html: str = "html", labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Tag costs from ``labelled_pages`` different pages that mark their main text.

    Only hashes are sorted to choose the pages; each page is counted where it
    is read, and copies count once.
    """
    page = F.xxhash64(html)
    known = pages.select(html).filter(F.col(html).rlike(r"(?i)<(article|main)[\s>]"))
    last = known.select(page.alias("page")).distinct().orderBy("page").limit(labelled_pages).agg(F.max("page")).first()[0]
    if last is None:
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"page": page, "tag": tag, "inside": inside, "n": n}
                for page, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for (tag, inside), n in tag_places(text).items()
            ]
            kinds = [("page", pa.int64()), ("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    places = known.select(page.alias("page"), html).filter(F.col("page") <= last)
    counted = places.mapInArrow(count, "page long, tag string, inside boolean, n long")
    once = counted.groupBy("page", "tag", "inside").agg(F.max("n").alias("n"))
    return tag_costs({(r[0], r[1]): r[2] for r in once.groupBy("tag", "inside").agg(F.sum("n")).collect()})


def extract_main_text(
    pages: DataFrame, html: str = "html", into: str = "text", costs: dict[str, float] | None = None
) -> DataFrame:
    """Replace column ``html`` by ``into``, the main text of the whole page.

    White space becomes single spaces and character references are decoded.
    A page that is null, empty or without words has the empty text.  Every row
    stays, with its other columns.  ``costs`` defaults to those learned from
    ``pages`` itself.
    """
    table = learn_tag_costs(pages, html) if costs is None else costs
    kept = pages.select(*(c for c in pages.columns if c not in (html, into)), html)
    schema = T.StructType([*kept.drop(html).schema.fields, T.StructField(into, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [best_text(page.as_py() or "", table) for page in batch.columns[-1]]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], into])

    return kept.mapInArrow(extract, schema)
