"""The main text of web pages, told from boilerplate by a minimum cut.

Each block of text is a vertex. What the page's markup and a classifier of the
text say about it is the capacity of its edge to the side of content or of
boilerplate; neighbours in page order and blocks of one element are joined by
edges whose capacity grows with their closeness in the document tree. The
minimum cut is the labelling that costs least.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Callable, Container
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import hash_sample, per_text
from omnibus.sources.tables import read_table

#: Pages from whose marked-up blocks the classifier learns.
TRAINING_PAGES = 2_000

HIDDEN = frozenset("head title script style template noscript textarea select button svg math canvas object iframe audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
#: Elements that hold text themselves; blocks belong together if the elements around these are the same.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary".split())
#: Start tags that end an open element of these names, unless a new list or table lies between.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
FENCES = frozenset("ul ol dl table".split())

MAIN_TAGS = frozenset(("article", "main"))
ASIDE_TAGS = frozenset("nav footer aside menu dialog".split())
LOOSE_TAGS = frozenset(("header", "form"))  # some pages wrap everything in one
MAIN_WORDS = frozenset("article articlebody main content post entry story".split())
#: Words in class, id or role that mark boilerplate wherever they stand.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus "
                        "respond replies related recommended recommendations share sharing social newsletter subscribe cookie cookies consent gdpr "
                        "breadcrumb breadcrumbs pagination copyright".split())
#: Words that mark boilerplate unless the page's article lies inside.
LOOSE_WORDS = frozenset("sidebar menu nav navbar navigation header footer banner notice notices alert popup modal overlay widget toolbar "
                        "login signup search complementary contentinfo form".split())
WORD = re.compile(r"[a-z]+")

MAIN, PLAIN, LOOSE, ASIDE = 1, 0, -1, -2
#: Cost of going against the markup, in the unit of log-odds; a positive one speaks for content.
MARKUP = {MAIN: 4.0, PLAIN: 0.5, LOOSE: -4.0, ASIDE: -9.0}
BESIDE_ARTICLE = -4.0  # unmarked text of a page that has an article
CLASSIFIER_LIMIT = 2.0
NEXT, SAME_ELEMENT = 1.0, 0.5


def mark(tag: str, attrs: list[tuple[str, str | None]], around: int) -> int:
    """What an element's markup says about its text, given what is said of the elements around it."""
    if around == ASIDE:
        return ASIDE
    words = set()
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop") and value and tag not in ("html", "body"):
            for part in value.lower().split():
                found = WORD.findall(part)
                if not {"no", "has", "with", "without"} & set(found):
                    words.update(found)
        elif name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return ASIDE
    if tag in ASIDE_TAGS or words & ASIDE_WORDS:
        return ASIDE
    if tag in MAIN_TAGS:
        return MAIN
    if around == MAIN:  # the article's own header holds its title
        return ASIDE if words & LOOSE_WORDS - {"header"} or tag == "form" else MAIN
    if words & LOOSE_WORDS or tag in LOOSE_TAGS:
        return around if words & MAIN_WORDS else LOOSE
    return MAIN if around == PLAIN and words & MAIN_WORDS else around


class Blocks(HTMLParser):
    """Collects a page's blocks of text.

    ``texts`` holds each block with its white space made single; ``marks`` what
    its markup says; ``linked`` its number of characters in links; ``edges``
    (block, block, capacity) joins neighbours.
    """

    def __init__(self, html: str):
        super().__init__()
        self.texts, self.marks, self.linked, self.edges = [], [], [], []
        self.open = [["", PLAIN, None]]  # name, mark, last block directly inside
        self.count = Counter()  # open elements by name
        self.hidden = self.links = self.link_chars = 0
        self.low = self.depth = 1  # depth of the tree: least since the last block, and at that block
        self.data = []
        self.feed(whole_markup(html))
        self.close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "br":
                self.data.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag == "a":
            self.links = 1
        if tag not in INLINE:
            self.end_block()
            self.leave(("p",))
            self.leave(ENDS.get(tag, ()), FENCES)
        self.open.append([tag, mark(tag, attrs, self.open[-1][1]), None])
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math"):  # only these may close themselves
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            self.leave((tag,), LINES)
        else:
            self.end_block()
            self.leave((tag,))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.data.append(data)
            self.link_chars += self.links and len(data)

    def leave(self, names: Container[str], fences: Container[str] = ()) -> None:
        """Close the innermost open element of these names, and all that it holds, unless a fence lies between."""
        if not any(self.count[name] for name in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                closed = [x[0] for x in self.open[i:]]
                self.count.subtract(closed)
                self.hidden -= sum(x in HIDDEN for x in closed)
                del self.open[i:]
                self.low = min(self.low, i)
                return
            if self.open[i][0] in fences:
                return

    def end_block(self) -> None:
        text = " ".join("".join(self.data).split())
        if text:
            n, home = len(self.texts), len(self.open) - 1
            while home and (self.open[home][0] in LINES or self.open[home][0] in INLINE):
                home -= 1
            if n:
                steps = self.depth + home + 1 - 2 * min(self.low, home + 1)
                self.edges.append((n - 1, n, NEXT / (1 + steps)))
            before = self.open[home][2]
            if before is not None:
                self.edges.append((before, n, SAME_ELEMENT))
            self.open[home][2] = n
            self.low = self.depth = home + 1
            self.texts.append(text)
            self.marks.append(self.open[-1][1])
            self.linked.append(self.link_chars)
        self.data.clear()
        self.link_chars = 0


def whole_markup(html: str) -> str:
    """``html`` without a comment or tag that its end cuts off."""
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0:
        html = html[:comment]
    cut = re.compile(r"<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


def signs(text: str, linked: int) -> list[str]:
    """The classifier's features: length in words, share of links, and whether a sentence ends the text."""
    share = 2 * linked >= len(text)
    return [f"words{min(7, (text.count(' ') + 1).bit_length())}", f"links{share + (linked > 0)}", f"end{text[-1] in '.!?…'}"]


#: Blocks of content and of boilerplate counted for each feature before any page is read.
FIRST_COUNTS = {
    "words1": (2, 8), "words2": (3, 8), "words3": (4, 7), "words4": (6, 5), "words5": (8, 3), "words6": (9, 2), "words7": (9, 1),
    "links0": (30, 12), "links1": (9, 4), "links2": (2, 18), "endTrue": (28, 10), "endFalse": (13, 24),
}


def fit(pages: DataFrame, rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Log-odds of content for each feature, from the blocks of about ``rows`` pages whose markup names their part."""
    def build():
        def count(html: bytes) -> list[dict]:
            page = Blocks(html.decode("utf-8", "replace"))
            return [{"sign": s, "main": m == MAIN} for t, m, n in zip(page.texts, page.marks, page.linked) if m != PLAIN for s in signs(t, n)]
        return count

    blocks = per_text(build, "array<struct<sign:string,main:boolean>>")
    sample = hash_sample(pages.where("html is not null"), "html", rows)
    found = sample.select(F.inline(blocks(F.col("html")))).groupBy("sign").agg(F.count_if("main").alias("main"), F.count_if(~F.col("main")).alias("other"))
    counts = {s: list(c) for s, c in FIRST_COUNTS.items()}
    for r in found.collect():  # one row per feature
        counts[r.sign][0] += r.main
        counts[r.sign][1] += r.other
    odds = {}
    for kind in ("words", "links", "end"):
        part = {s: c for s, c in counts.items() if s.startswith(kind)}
        main, other = map(sum, zip(*part.values()))
        odds |= {s: math.log(m / main) - math.log(o / other) for s, (m, o) in part.items()}
    return odds


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each vertex, whether it is on the side of content in the labelling that costs least.

    A positive cost is paid for calling the vertex boilerplate, a negative one
    for calling it content; an edge's capacity is paid if its ends differ. A
    vertex whose own cost outweighs all its edges keeps its side in every
    minimum cut, so only the others take part in the maximum flow.
    """
    near = [{} for _ in costs]
    for i, j, capacity in edges:
        near[i][j] = near[i].get(j, 0.0) + capacity
        near[j][i] = near[j].get(i, 0.0) + capacity
    costs, side = list(costs), [None] * len(costs)
    weight = [sum(x.values()) for x in near]
    ready = [i for i, c in enumerate(costs) if abs(c) >= weight[i]]
    while ready:
        i = ready.pop()
        if side[i] is not None:
            continue
        side[i] = costs[i] >= 0
        for j, capacity in near[i].items():
            if side[j] is None:
                costs[j] += capacity if side[i] else -capacity
                weight[j] -= capacity
                if abs(costs[j]) >= weight[j]:
                    ready.append(j)
    left = [i for i, s in enumerate(side) if s is None]
    if left:
        content = maximum_flow({i: {j: c for j, c in near[i].items() if side[j] is None} for i in left}, {i: costs[i] for i in left})
        for i in left:
            side[i] = i in content
    return side


def maximum_flow(room: dict[int, dict[int, float]], costs: dict[int, float]) -> set[int]:
    """Vertices on the source's side once no more flow fits; a positive cost is an edge from the source, a negative one to the sink."""
    source = {i: c for i, c in costs.items() if c > 0}
    sink = {i: -c for i, c in costs.items() if c < 0}
    least = 1e-9
    while True:
        level = {i: 0 for i, c in source.items() if c > least}
        queue = deque(level)
        while queue:
            i = queue.popleft()
            for j, c in room[i].items():
                if c > least and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not any(sink.get(i, 0) > least for i in level):
            return set(level)
        untried = {i: list(room[i]) for i in level}
        for start in [i for i, c in source.items() if c > least]:
            path = [start]
            while path:
                i = path[-1]
                if sink.get(i, 0) > least:
                    flow = min(source[start], sink[i], *[room[a][b] for a, b in zip(path, path[1:])])
                    source[start] -= flow
                    sink[i] -= flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    if source[start] <= least:
                        break
                    full = next((k for k, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= least), None)
                    if full is not None:
                        del path[full + 1:]
                    continue
                while untried[i]:
                    j = untried[i][-1]
                    if room[i][j] > least and level.get(j) == level[i] + 1:
                        path.append(j)
                        break
                    untried[i].pop()
                else:  # a dead end
                    path.pop()
                    if path:
                        untried[path[-1]].pop()


def extract(html: str, odds: dict[str, float]) -> str:
    """The blocks of a page's main text, one a line."""
    page = Blocks(html)
    plain = BESIDE_ARTICLE if MAIN in page.marks else MARKUP[PLAIN]
    costs = [(plain if m == PLAIN else MARKUP[m]) + max(-CLASSIFIER_LIMIT, min(CLASSIFIER_LIMIT, sum(odds[s] for s in signs(t, n))))
             for t, m, n in zip(page.texts, page.marks, page.linked)]
    return "\n".join(t for t, keep in zip(page.texts, minimum_cut(costs, page.edges)) if keep)


def main_texts(pages: DataFrame, odds: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every row of ``pages``.

    Character references are decoded, white space inside a block is one space and
    blocks are joined by line ends. A page without content, or with a null html,
    has an empty text; repeated rows each give a row. ``odds`` is the result of
    ``fit``, by default on ``pages``.
    """
    odds = odds or fit(pages)

    def build() -> Callable[[bytes], str]:
        return lambda html: extract(html.decode("utf-8", "replace"), odds)

    return (pages.select("page_id", "url", per_text(build, "string")(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in the folder."""
    return main_texts(read_table(spark, folder, "pages", "page_id", "url", "html"))
