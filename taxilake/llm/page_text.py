"""Main text of web pages, by a tree-shaped graphical model over their elements.

Every element is frame (it holds the main text among other things), main text, or neither.
An element's tag, the words of its class, id and role, and the size and links of its own
text speak for one of the three; so does what its parent is. Messages up and down the tree
combine all of it into each element's chances, and the texts of elements most likely to be
main text stay.

The model is counted from labelled pages: layouts labelled by hand, and pages that mark
their own article, which show what the pages at hand look like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.page_layouts import FILLERS, LAYOUTS

FRAME, MAIN, OTHER = range(3)
#: Pages marking their own article that the model is counted from at most.
SAMPLE_PAGES = 1_000
#: Children that speak for their parent's state in full; more share that weight, as they are much alike.
_VOICES = 2.0

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head title script style template noscript svg iframe object select textarea button datalist".split())
_HEAD = set("head title meta link base script style noscript template".split())
_INLINE = set("a abbr acronym b bdi bdo big br button cite code data datalist del dfn em font i img input ins kbd "
              "label map mark meter output progress q ruby rt rp s samp select small span strike strong sub sup "
              "textarea time tt u var wbr script style template noscript svg iframe object".split())
# Elements that a new one of the same family ends, and the element that holds such a family.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Words of class, id and role, by what they name; the first kind found counts.
_NAMES = {
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "comments": "comment comments disqus reply replies discussion respond feedback reviews",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs",
    "notice": "cookie cookies consent notice gdpr popup modal overlay alert warning dialog",
    "beside": "sidebar aside widget widgets related recommended popular trending complementary teaser",
    "form": "form newsletter subscribe subscription signup login search",
    "share": "share sharing social follow",
    "end": "footer copyright legal colophon contentinfo",
    "main": "content article post entry story main text body prose",
    "top": "header masthead topbar logo",
}
_KINDS = {word: kind for kind, words in _NAMES.items() for word in words.split()}
_ORDER = list(_NAMES)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKED = ("article", "main")


def _named(attributes: dict) -> str:
    text = " ".join(filter(None, (attributes.get("class"), attributes.get("id"), attributes.get("role"))))
    kinds = {_KINDS[w] for w in map(str.lower, _WORD.findall(text)) if w in _KINDS}
    return min(kinds, key=_ORDER.index) if kinds else ""


class Page(HTMLParser):
    """The elements of a page in order, and its pieces of text with the block each is in.

    Inline elements count as their parent's text unless their names say what they are.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], ["page"], [""], [None]
        self.sizes, self.linked = [0], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.stack: list[tuple[str, int]] = [("page", 0)]
        self.open: Counter = Counter()
        self.hidden = self.block = 0
        self.feed(html)
        self.close()

    def _cut(self, place: int) -> None:
        for tag, _ in self.stack[place:]:
            self.open[tag] -= 1
            self.hidden -= tag in _HIDDEN
        del self.stack[place:]

    def _end_open(self, tags: set[str], holders: set[str] | None) -> None:
        """End the innermost open element of ``tags``, looking no further than its holder."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i][0]
            if tag in tags:
                return self._cut(i)
            if tag in holders if holders else tag not in _INLINE:
                return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        inline = tag in _INLINE
        if self.open["head"] and tag not in _HEAD:
            self._end_open({"head"}, {"page"})
        if not inline:
            self.block += 1
            if self.open["p"]:
                self._end_open({"p"}, None)
            if tag in _ENDS and any(self.open[t] for t in _ENDS[tag][0]):
                self._end_open(*_ENDS[tag])
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        attributes = dict(attrs) if attrs else {}
        name = _named(attributes) if attrs else ""
        node = self.stack[-1][1]
        if not inline or name:
            self.parents.append(node)
            node = len(self.tags)
            self.tags.append(tag)
            self.names.append(name)
            self.marks.append(attributes.get("data-part"))
            self.sizes.append(0)
            self.linked.append(0)
        self.stack.append((tag, node))
        self.open[tag] += 1
        self.hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.block += 1
        if self.open[tag]:
            self._end_open({tag}, None if tag in _INLINE else {"page"})

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.stack[-1][1]
        self.pieces.append((self.block, node, data))
        size = len(data.strip())
        self.sizes[node] += size
        if self.open["a"]:
            self.linked[node] += size

    def features(self) -> Iterator[tuple[str, str, str]]:
        for tag, name, size, linked in zip(self.tags, self.names, self.sizes, self.linked):
            amount = (size > 0) + (size > 40) + (size > 200)
            yield f"tag {tag}", f"name {name}", f"text {amount} {2 * linked > size}"

    def states(self) -> list[int]:
        """What each element is, read from ``data-part`` marks or else from article and main elements."""
        marked = any(self.marks)
        state = [OTHER] * len(self.tags)
        for i in range(1, len(self.tags)):
            above = state[self.parents[i]]
            if marked:
                main, other = self.marks[i] == "main", self.marks[i] == "other"
            else:
                main = self.tags[i] in _MARKED
                other = self.tags[i] in ("nav", "aside", "form", "footer") or self.names[i] in _ORDER[:8]
            state[i] = OTHER if above == MAIN and other else MAIN if main or above == MAIN else OTHER
            if main and above == OTHER:
                up = self.parents[i]
                while up >= 0 and state[up] == OTHER:
                    state[up] = FRAME
                    up = self.parents[up]
        return state


@dataclass(frozen=True)
class PageModel:
    """Chances of each feature in each state, and of each state below each other."""

    features: dict[str, tuple[float, float, float]]
    unseen: tuple[float, float, float]
    below: tuple[tuple[float, float, float], ...]

    def marginals(self, page: Page) -> list[list[float]]:
        """The chances of every element's states, by messages up and then down the tree."""
        n, parents, below = len(page.tags), page.parents, self.below
        children = Counter(parents)
        own = []
        for found in page.features():
            a, b, c = (self.features.get(f, self.unseen) for f in found)
            own.append([a[s] * b[s] * c[s] for s in range(3)])
        own[0] = [1.0, 1e-9, 1e-9]
        message: list = [None] * n
        for i in range(n - 1, 0, -1):
            x, y, z = own[i]
            message[i] = sent = [t[0] * x + t[1] * y + t[2] * z for t in below]
            weight = min(1.0, _VOICES / children[parents[i]])
            above = [u * v ** weight for u, v in zip(own[parents[i]], sent)]
            top = max(above)
            own[parents[i]] = [max(v / top, 1e-30) for v in above]
        for i in range(n):
            if i:
                # what the parent is, and what the element is in each case
                shares = [u / v for u, v in zip(own[parents[i]], message[i])]
                own[i] = [own[i][s] * sum(shares[t] * below[t][s] for t in range(3)) for s in range(3)]
            total = sum(own[i])
            own[i] = [v / total for v in own[i]]
        return own

    def main_text(self, html: str) -> str:
        """Blocks of main text, one to a line, with white space made single spaces."""
        page = Page(html)
        chances = self.marginals(page)
        blocks: dict[int, list[str]] = {}
        for block, node, text in page.pieces:
            if chances[node][MAIN] > 0.5:
                blocks.setdefault(block, []).append(text)
        return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def page_counts(html: str) -> Counter:
    """How often a labelled page has each (feature, state) and each (state above, state)."""
    page = Page(html)
    states = page.states()
    counts = Counter((f, s) for found, s in zip(page.features(), states) for f in found)
    counts.update((f"below {states[p]}", s) for p, s in zip(page.parents[1:], states[1:]))
    return counts


def _model(*sources: Counter) -> PageModel:
    """Put counts from several sources together, each with the same weight."""
    total: Counter = Counter()
    for counts in sources:
        size = sum(v for (f, _), v in counts.items() if f.startswith("tag ")) or 1
        for key, v in counts.items():
            total[key] += 1_000 * v / size
    names = {f for f, _ in total if not f.startswith("below ")}
    states = [sum(v for (f, s), v in total.items() if f.startswith("tag ") and s == k) + 1 for k in range(3)]
    share = lambda f: tuple((total[f, s] + 0.0001) / states[s] for s in range(3))
    below = []
    for above in range(3):
        # by their meaning, only frame holds frame, and nothing but frame and main text holds main text
        possible = (above == FRAME, above != OTHER, True)
        row = [total[f"below {above}", s] + (0.1 if p else 1e-6) for s, p in enumerate(possible)]
        below.append(tuple(v / sum(row) for v in row))
    return PageModel({f: share(f) for f in names}, share(""), tuple(below))


def train(pages: DataFrame, sample: int = SAMPLE_PAGES) -> PageModel:
    """Count the model from the hand-labelled layouts and from ``pages`` that mark their article.

    At most ``sample`` different ones are taken, by the hash of their html; without any, the layouts do.
    """
    hand: Counter = Counter()
    for layout in LAYOUTS:
        hand += page_counts(re.sub("|".join(FILLERS), lambda m: FILLERS[m[0]], layout))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for html in batch.column(0).to_pylist():
                counts += page_counts(html)
            rows = [(f, s, n) for (f, s), n in counts.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("feature", "state", "n"), r)) for r in rows], schema=pa.schema(
                [("feature", pa.string()), ("state", pa.int32()), ("n", pa.int64())]))

    marked = (pages.select("html", F.xxhash64("html").alias("h"))
              .where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")))
    # hashes are chosen first, so only the sample's pages move
    first = marked.select("h").distinct().orderBy("h").limit(sample)
    chosen = marked.join(F.broadcast(first), "h").groupBy("h").agg(F.first("html").alias("html")).select("html")
    rows = (chosen.mapInArrow(run, "feature string, state int, n bigint")
            .groupBy("feature", "state").agg(F.sum("n").alias("n")).collect())
    return _model(hand, Counter({(r["feature"], r["state"]): r["n"] for r in rows}))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Add ``text``, each page's main text, to the columns of ``pages``; one so named is replaced.

    Null and empty pages, and pages without main text, give an empty text.
    """
    pages = pages.drop("text")
    place = pages.columns.index("html")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema] + ["text string"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(h.as_py() or "") for h in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page of a folder of tables, and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_text(pages, train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
