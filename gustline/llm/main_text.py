"""Extracts the main text of web pages by the wrapper that the pages of a site share.

Each page becomes a tree of its parts, such as ``article`` or ``div``, with a slot wherever a part has text of its own. Simple tree
matching lays the tree of every page over the commonest tree of its host, so slots with the same task meet. A text that most pages
of the host have in a slot belongs to the template; what varies is content. Menus and adverts may vary too: parts whose tag or class
names say so are no content anywhere.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import saved
from gustline.llm.urls import host_and_path

PARTS = {"article", "aside", "body", "div", "fieldset", "footer", "form", "header", "main", "nav", "section"}
BLOCKS = PARTS | set("address blockquote br caption center dd details dialog dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol option p pre "
                     "summary table tbody td tfoot th thead title tr ul".split())
#: Elements whose content is no text, and void elements, which have none.
HIDDEN = set("button canvas datalist head iframe math noscript object script select style svg template textarea title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Tags and words of class names, ids and roles that mark parts beside the main text.
BESIDE_TAGS = {"aside", "dialog", "fieldset", "footer", "form", "header", "nav"}
BESIDE_WORDS = set("""
ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer
login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply search share sharing sidebar
social sponsor sponsored subscribe toolbar widget widgets
""".split())
#: Parts nested deeper count as text of the part around them.
DEEPEST = 50
#: A text is the template's if this share of a host's pages, and at least so many of them, have it in the same slot.
SHARE = 0.5
PAGES = 3
#: Hosts with a larger share of all pages are spread over several tasks. There can't be more of them than 1 / HOT.
HOT = 0.001

_WORD = re.compile(r"[a-z]+")


class _Part:
    """An open element that may hold text. ``marked`` tells that its tag or its names put it beside the main text."""

    def __init__(self, tag: str, around: _Part | None = None, marked: str = ""):
        self.tag, self.around, self.marked = tag, around, marked
        self.depth = around.depth + 1 if around else 0
        self.children = around.children if around else []
        self.outer = around if around and around.marked else around and around.outer

    def beside(self) -> bool:
        part = self
        while part and not part.marked:
            part = part.outer
        return part is not None


class _Page(HTMLParser):
    """Reads a page into a tree of parts, ``[label, children]`` with 0 for each slot, and the slots' texts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.part, self.hidden, self.inside = _Part("body"), "", Counter()
        self.tree, self.text, self.slots = self.part.children, [], []
        self.feed(html)
        self.close()
        self._end_slot()

    def _end_slot(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.part.children.append(0)
            self.slots.append((text, self.part))
        self.text = []

    def _leave(self) -> None:
        self._end_slot()
        self.inside[self.part.tag] -= 1
        self.part = self.part.around

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden or tag not in BLOCKS and tag not in HIDDEN:
            return
        self.text.append(" ")
        if tag in HIDDEN:
            self.hidden = tag
            return
        if tag in VOID:
            return
        if self.part.tag == "p" or tag == self.part.tag in ("li", "dd", "dt", "td", "tr"):  # these need no end tag
            self._leave()
        if tag in ("h1", "main"):
            part = self.part
            while part:  # what holds the headline holds the main text, whatever its names say
                part.marked, part = "" if part.marked == "names" else part.marked, part.outer
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        marked = "names" if tag not in ("body", "main") and BESIDE_WORDS.intersection(_WORD.findall(names)) else ""
        if tag in BESIDE_TAGS and not (tag == "header" and (self.inside["article"] or self.inside["main"])):
            marked = "tag"
        if tag in PARTS and tag != "body" or marked:
            self._end_slot()
            self.part = _Part(tag, self.part, marked)
            self.inside[tag] += 1
            if self.part.depth <= DEEPEST:
                children: list = []
                self.part.children.append([re.sub(r"[\d\s]+", " ", f"{tag} {names}").strip(), children])
                self.part.children = children

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag in BLOCKS:
            self.text.append(" ")
            while self.inside[tag] and self.part.tag != tag:
                self._leave()
            if self.inside[tag]:
                self._leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def read_page(html: str) -> tuple[str, list[str], list[bool]]:
    """The tree of a page as JSON, the text of each slot, and whether the slot may be content. Its slots are numbered as they come."""
    page = _Page(html)
    return json.dumps(page.tree), [text for text, _ in page.slots], [not part.beside() for _, part in page.slots]


def n_slots(children: list) -> int:
    return sum(1 if node == 0 else n_slots(node[1]) for node in children)


def _n_nodes(children: list) -> int:
    return sum(1 if node == 0 else 1 + _n_nodes(node[1]) for node in children)


def _places(children: list, first: int) -> list[int]:
    """Number of the first slot at or after each child, and after all."""
    return list(accumulate((n_slots([node]) for node in children), initial=first))


def matched(a: list, b: list, i: int = 0, j: int = 0) -> tuple[int, list[tuple[int, int]]]:
    """The most nodes that two lists of children can share in order, and their slots that meet. Slots are numbered from ``i`` and ``j`` on."""
    def same(nodes: list, i: int, j: int) -> tuple[int, list[tuple[int, int]]]:
        return _n_nodes(nodes), [(i + k, j + k) for k in range(n_slots(nodes))]

    # Equal children at both ends meet in some largest match, so only what lies between needs comparing.
    shorter = min(len(a), len(b))
    head = next((k for k in range(shorter) if a[k] != b[k]), shorter)
    tail = next((k for k in range(shorter - head) if a[-1 - k] != b[-1 - k]), shorter - head)
    a_at, b_at = _places(a, i), _places(b, j)
    score, pairs = same(a[:head], i, j)
    more, ends = same(a[len(a) - tail:], a_at[len(a) - tail], b_at[len(b) - tail])
    rows, columns = range(head, len(a) - tail), range(head, len(b) - tail)
    best = {}
    for x in rows:
        for y in columns:
            above, before, corner = best.get((x - 1, y), (0, None)), best.get((x, y - 1), (0, None)), best.get((x - 1, y - 1), (0, None))
            choice = max(above, before, key=lambda c: c[0])
            if a[x] == 0 or b[y] == 0:
                points, met = (1, [(a_at[x], b_at[y])]) if a[x] == b[y] else (0, [])
            elif a[x][0] == b[y][0]:
                points, met = matched(a[x][1], b[y][1], a_at[x], b_at[y])
                points += 1
            else:
                points, met = 0, []
            if corner[0] + points > choice[0]:
                choice = corner[0] + points, (corner[1], met)
            best[x, y] = choice
    points, chain = best[rows[-1], columns[-1]] if rows and columns else (0, None)
    steps = []
    while chain:
        chain, met = chain
        steps.append(met)
    return score + points + more, pairs + [pair for met in reversed(steps) for pair in met] + ends


@lru_cache(maxsize=20_000)
def matched_slots(tree: str, other: str) -> list[int]:
    """For each slot of a tree, the slot of the other tree that simple tree matching lays it on, or -1."""
    a, b = json.loads(tree), json.loads(other)
    found = dict(matched(a, b)[1])
    return [found.get(i, -1) for i in range(n_slots(a))]


def _read(htmls: pa.Array) -> pa.Array:
    rows = [read_page(html or "") for html in htmls.to_pylist()]
    tree, slots, free = zip(*rows) if rows else [()] * 3
    return pa.StructArray.from_arrays([pa.array(tree, pa.string()), pa.array(slots, pa.list_(pa.string())), pa.array(free, pa.list_(pa.bool_()))],
                                      ["tree", "slots", "free"])


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in place of its HTML; a column with the name of ``text_col`` is replaced.

    White space becomes single spaces, and blocks are joined by one. A slot's text stays if it isn't the template's; where nothing would
    stay, all that may be content does, so a site whose pages are all alike keeps its text. Null and empty pages, and pages without any main
    text, have an empty text. Urls without a host have no template, nor do hosts with fewer than three pages. Repeated rows count as pages.
    """
    read = F.arrow_udf(_read, "struct<tree: string, slots: array<string>, free: array<boolean>>")
    match = F.arrow_udf(lambda a, b: pa.array(map(matched_slots, a.to_pylist(), b.to_pylist()), pa.list_(pa.int32())), "array<int>")
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    host = F.nullif(host_and_path(F.col(url_col))[0], F.lit(""))
    parsed = pages.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), host.alias("host"), read(html_col).alias("page"))

    # Pages are read twice: what a template needs of them is small, so their texts are shuffled once and never saved.
    texts = F.transform("page.slots", lambda t: F.xxhash64(t)).alias("texts")
    shapes = saved(parsed.filter("host is not null").select("host", "page.tree", texts), "page-shapes")
    trees = shapes.groupBy("host", "tree").agg(F.count("*").alias("n"))
    sites = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("wrapper"), F.sum("n").alias("pages"))
    sites = saved(sites.filter(F.col("pages") >= PAGES), "sites")

    # A host with a third of all pages would otherwise meet its wrapper in one task.
    least = shapes.count() * HOT
    hot = F.broadcast(sites.filter(F.col("pages") > least).select("host", F.ceil(F.col("pages") / least).cast("int").alias("tasks")))
    tasks = F.coalesce("tasks", F.lit(1))

    def with_site(rows: DataFrame, site: DataFrame) -> DataFrame:
        rows = rows.join(hot, "host", "left").withColumn("task", F.floor(F.rand(1) * tasks).cast("int")).drop("tasks")
        site = site.join(hot, "host", "left").withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1))).drop("tasks")
        return rows.join(site, ["host", "task"], "left")

    placed = with_site(shapes, sites).filter("wrapper is not null").select("host", "pages", F.arrays_zip(match("tree", "wrapper").alias("place"), "texts").alias("slots"))
    placed = placed.select("host", "pages", F.inline("slots").alias("place", "text")).filter("place >= 0")
    common = placed.groupBy("host", "place", "text").agg(F.count("*").alias("n"), F.first("pages").alias("pages"))
    common = common.filter((F.col("n") >= PAGES) & (F.col("n") > F.col("pages") * SHARE))
    template = common.groupBy("host").agg(F.collect_list(F.struct("place", "text")).alias("template"))  # at most one text a slot
    template = saved(sites.join(template, "host").select("host", "wrapper", "template"), "templates")

    rows = with_site(parsed, template)
    places = F.when(F.col("wrapper").isNotNull(), match("page.tree", F.coalesce("wrapper", F.lit("[]")))).otherwise(F.array().cast("array<int>"))
    slots = F.filter(F.arrays_zip(F.col("page.slots").alias("text"), F.col("page.free").alias("free"), places.alias("place")), lambda s: s["free"])
    rows = rows.select("row", "template", slots.alias("slots"))
    fixed = lambda s: F.array_contains("template", F.struct(s["place"].alias("place"), F.xxhash64(s["text"]).alias("text")))
    varying = F.filter("slots", lambda s: ~F.coalesce(fixed(s), F.lit(False)))
    content = F.when(F.size(varying) > 0, varying).otherwise(F.col("slots"))
    text = F.array_join(F.transform(content, lambda s: s["text"]), " ")
    return rows.select(*(F.col(f"row.`{c}`") for c in others), text.alias(text_col))
