"""Main text of web pages by wrapper induction.

Pages of one host share templates. In every page's element tree, like neighbours are
merged into one slot, which its path names on all pages of the host. Slots whose text
stays the same are template; where the varying text lies is the content element, for
each frequent layout of the host. Its blocks, without menus, forms, adverts and the like
inside it, are the text of each page.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.scratch import checkpointed
from shopstream.sources.landed import table_path

#: Elements without an end tag, and elements that a browser shows as blocks.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold an article, and headings that mark where one starts.
HOLDERS = frozenset("html body main article section div center table tbody tr td".split())
HEADINGS = frozenset(("h1", "h2"))
#: Elements whose slots tell one layout from another.
FRAMES = frozenset("body main article section div center".split())
#: Elements that never hold main text, and words of class, id or role that mark others.
NEVER = frozenset(
    "head script style template noscript svg canvas iframe object audio video nav footer aside form button select textarea dialog menu".split()
)
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form login menu "
    "modal nav navbar navigation newsletter notice notification notifications pager pagination popup promo promotion promoted related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Deepest nesting that is followed; elements below it count as their ancestor's text.
DEPTH = 200

_WORDS = re.compile(r"[a-z]+")
_CASES = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Element:
    """An element: its tag, a name for its slot, and its elements and texts in order."""

    __slots__ = ("tag", "slot", "extra", "items")

    def __init__(self, tag: str, names: str = ""):
        words = _WORDS.findall(_CASES.sub(" ", names).lower())
        self.tag = tag
        self.slot = tag + "".join("." + w for w in words[:4])
        self.extra = tag in NEVER or not MARKS.isdisjoint(words)
        self.items: list[Element | str] = []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self._open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and any(e.tag == tag for e in self._open):
            return
        values = dict(attrs)
        element = Element(tag, " ".join(filter(None, (values.get("class"), values.get("id"), values.get("role")))))
        element.extra |= "hidden" in values
        if tag in BLOCKS:
            self._close(("p",), until=("td", "th", "li", "div", "article", "section"))
        if tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            self._close(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,), until=("ul", "ol", "table", "dl", "tbody"))
        self._open[-1].items.append(element)
        if tag not in VOID and len(self._open) < DEPTH:
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS and len(self._open) > 1 and self._open[-1].tag == tag:
            self._open.pop()

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._close((tag,), until=())

    def handle_data(self, data):
        self._open[-1].items.append(data)

    def _close(self, tags, until):
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place].tag in tags:
                del self._open[place:]
                return
            if self._open[place].tag in until:
                return


def parse(html: str | None) -> Element:
    """The element tree of a page; broken markup is mended as browsers do, roughly."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def skeleton(element: Element, inside: bool = False) -> list:
    """[slot, checksum of its own text, its length, slots inside] with like neighbours merged."""
    inside = inside or element.tag in ("article", "main")
    own, slots = "", {}
    for item in element.items:
        if isinstance(item, str):
            own += item
        elif not unwanted(item, inside):
            if item.tag in BLOCKS:
                part = skeleton(item, inside)
                slots[item.slot] = merged(slots[item.slot], part) if item.slot in slots else part
            else:
                own += " ".join(texts(item, inside))
    own = " ".join(own.split())
    return [element.slot, zlib.crc32(own.encode()), len(own), list(slots.values())]


def merged(a: list, b: list) -> list:
    inside = {part[0]: part for part in a[3]}
    for part in b[3]:
        inside[part[0]] = merged(inside[part[0]], part) if part[0] in inside else part
    return [a[0], (a[1] * 31 + b[1]) & 0xFFFFFFFF, a[2] + b[2], list(inside.values())]


def unwanted(element: Element, inside: bool) -> bool:
    """True for elements that are no main text; a header counts only within an article."""
    return element.extra or (element.tag == "header" and not inside)


def texts(element: Element, inside: bool = False, dropped: frozenset[str] = frozenset(), path: str = "") -> list[str]:
    """The element's blocks of text, in order, without empty ones and the own text of `dropped` slots."""
    found, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    def walk(element: Element, inside: bool, path: str | None, kept: bool) -> None:
        inside = inside or element.tag in ("article", "main")
        for item in element.items:
            if isinstance(item, str):
                if kept:
                    line.append(item)
            elif item.tag == "br":
                line.append(" ")
            elif not unwanted(item, inside):
                if item.tag not in BLOCKS:
                    walk(item, inside, None, kept)  # all within it is its slot's own text
                    continue
                end()
                if path is None:
                    walk(item, inside, None, kept)
                else:
                    below = f"{path}/{item.slot}"
                    walk(item, inside, below, below not in dropped)
                end()

    walk(element, inside, path, path not in dropped)
    end()
    return found


def tag_of(path: str) -> str:
    return path.rpartition("/")[2].split(".")[0]


def layout_of(paths: Iterable[str]) -> str:
    """A checksum of the frames among a page's slots."""
    return str(zlib.crc32("\n".join(sorted(p for p in paths if tag_of(p) in FRAMES)).encode()))


def content_path(weights: dict[str, float]) -> str:
    """Path of the element that holds the varying text, by the weight of each slot's own text."""
    total, inside = Counter(), defaultdict(set)
    for path, weight in weights.items():
        total[path] += weight
        while path:
            parent = path.rpartition("/")[0]
            inside[parent].add(path)
            total[parent] += weight
            path = parent
    path = ""
    while True:
        best = max(sorted(inside[path]), key=total.__getitem__, default=None)
        if best is None or not total[best] or total[best] < 0.6 * total[path] or tag_of(best) not in HOLDERS:
            return path
        if not HEADINGS.isdisjoint(map(tag_of, inside[path])):
            return path
        path = best


def own_texts(tree: list, path: str = "") -> dict[str, tuple[int, int]]:
    """Checksum and length of the own text of every slot, by its path."""
    found = {path: (tree[1], tree[2])}
    for part in tree[3]:
        found.update(own_texts(part, f"{path}/{part[0]}"))
    return found


def extract(html: str | None, wrapper: dict) -> str:
    """Main text of a page by its host's wrapper, or by its own text where that does not fit."""
    root = parse(html)
    own = own_texts(skeleton(root))
    dropped = frozenset(path for path, text in wrapper["template"].items() if path in own and own[path][0] == text)
    content = wrapper["content"].get(layout_of(own), wrapper["content"][""])
    found = _at(root, content)
    if not found:
        content = content_path({path: 0 if path in dropped else chars for path, (_, chars) in own.items()})
        found = _at(root, content)
    whole = [t for e, inside in found for t in texts(e, inside)]
    blocks = [t for e, inside in found for t in texts(e, inside, dropped, content)] if dropped else whole
    return "\n".join(whole if sum(map(len, blocks)) < 0.5 * sum(map(len, whole)) else blocks)


def _at(root: Element, path: str) -> list[tuple[Element, bool]]:
    """Elements at a path of slots, each with whether it is within an article."""
    level = [(root, False)]
    for slot in path.split("/")[1:]:
        level = [
            (item, inside or e.tag in ("article", "main"))
            for e, inside in level for item in e.items if isinstance(item, Element) and item.slot == slot and not unwanted(item, inside)
        ]
    return level


def induce_wrappers(pages: DataFrame, constant: float = 0.9, least_pages: int = 5) -> DataFrame:
    """(host, wrapper) of every host in `pages` (host, html), from all its pages.

    A slot is template if its text is the same on a share of `constant` of at least
    `least_pages` pages that have it. The wrapper keeps that text's checksum, as only
    this text is left out of a page, not what differs or lies in blocks inside the slot.
    Layouts of at least `least_pages` pages and a hundredth of the host's have a content
    element of their own; other pages take the whole host's, if they have it.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, chars = Counter(), Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                own = own_texts(skeleton(parse(html.as_py())))
                layout = layout_of(own)
                for path, (text, length) in own.items():
                    count[host, layout, path, text] += 1
                    chars[host, layout, path, text] += length
            rows = [(*key, pages, chars[key]) for key, pages in count.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(votes_schema.names, row)) for row in rows], schema=votes_schema)

    votes_schema = pa.schema([(c, pa.string()) for c in ("host", "layout", "path")] + [(c, pa.int64()) for c in ("text", "pages", "chars")])
    votes = checkpointed(pages.select("host", "html").mapInArrow(outline, "host string, layout string, path string, text long, pages long, chars long"))

    # every page has the root's slot, so its votes count the pages
    sizes = votes.where("path = ''").groupBy("host", "layout").agg(F.sum("pages").alias("size"))
    totals = sizes.groupBy("host").agg(F.sum("size").alias("total"))
    frequent = sizes.join(totals, "host").where((F.col("size") >= least_pages) & (F.col("size") >= 0.01 * F.col("total")))
    frequent = frequent.select("host", "layout", F.col("layout").alias("known"))

    same = votes.groupBy("host", "path", "text").agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
    same = same.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.max(F.struct("pages", "chars", "text")).alias("most"))
    template = (F.col("pages") >= least_pages) & (F.col("most.pages") >= constant * F.col("pages")) & (F.col("most.chars") > 0)
    same = same.select("host", "path", F.when(template, F.col("most.text")).alias("text"))
    lengths = votes.groupBy("host", "layout", "path").agg(F.sum("chars").alias("chars")).join(frequent, ["host", "layout"], "left")
    lengths = lengths.groupBy("host", "path", F.coalesce("known", F.lit("")).alias("layout")).agg(F.sum("chars").alias("chars"))
    slots = lengths.join(same, ["host", "path"]).groupBy("host").agg(F.collect_list(F.struct("layout", "path", "text", "chars")).alias("slots"))

    def decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            wrappers = []
            for found in frame["slots"]:
                template, weights = {}, defaultdict(Counter)
                for s in found:
                    if s["text"] is not None:
                        template[s["path"]] = s["text"]
                    for layout in {"", s["layout"]}:
                        weights[layout][s["path"]] += 0 if s["text"] is not None else s["chars"]
                wrappers.append(json.dumps({"content": {layout: content_path(w) for layout, w in weights.items()}, "template": template}))
            yield pd.DataFrame({"host": frame["host"], "wrapper": wrappers})

    return slots.mapInPandas(decide, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of `pages` (page_id, url, html): page_id, url, text and n_chars.

    A null or empty page, or one without main text, gives an empty string. Pages without
    a url count as one host. Repeated rows give repeated results.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    wrappers = checkpointed(induce_wrappers(hosted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, wrapper in zip(batch.column("html"), batch.column("wrapper")):
                found.append(extract(html.as_py(), json.loads(wrapper.as_py())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    joined = hosted.join(wrappers, "host").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the page table."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")))
