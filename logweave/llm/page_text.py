"""The main text of web pages by a graphical model over the page's element tree.

Every block element and every run of text is a node that either has main content or has not. Its tag,
class names, length and links speak for one of the two; potentials between parent and child
tie them together. Sum-product messages, up the tree and down again, give each text its
probability. All weights are learned from labelled pages.

Pages seldom come with labels, so ``labelled_pages`` makes them: it takes the blocks of pages whose
own markup tells articles from the rest, and sets them into many other layouts, where each block's label is known.
Where few pages have such markup, made-up articles join them.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import split_small
from logweave.sources.tables import read_table

SAMPLE_PAGES = 300
SAMPLE_CHARS = 20_000
LAYOUTS = 3

_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
              "footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td "
              "tfoot th thead tr ul".split())
#: Elements whose text is never shown as page text.
_DROPPED = set("head title script style noscript template svg iframe object audio video canvas select textarea button "
               "datalist annotation annotation-xml".split())
#: Blocks inside these do not end the paragraph around them.
_SEALED = {"button", "object", "template", "noscript"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends an open element of these names before it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_HOLDERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


class PageTree(HTMLParser):
    """Block elements and text runs of a page, parents before children. Text keeps page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.features, self.text = [-1], [["root"]], [None]
        self.size, self.links = [0], [0]
        self.open, self.dropped, self.link, self.run = [("", 0)], 0, False, None
        self.feed(html)
        self.close()
        self._finish()

    def _add(self, features: list[str], text: list[str] | None) -> int:
        self.parent.append(self.open[-1][1])
        self.features.append(features)
        self.text.append(text)
        self.size.append(0)
        self.links.append(0)
        return len(self.parent) - 1

    def _close_to(self, names: set[str], holders: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in names:
                self.dropped -= sum(name in _DROPPED for name, _ in self.open[at:])
                if self.run is not None and self.parent[self.run] >= self.open[at][1]:
                    self.run = None
                del self.open[at:]
                return
            if self.open[at][0] in holders:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        elif tag in _VOID:
            self.handle_data(" ")
        elif tag in _BLOCKS or tag in _DROPPED:
            if tag in _BLOCKS and tag not in _ENDS:
                self._close_to({"p"}, _BLOCKS - {"p"} | _SEALED)
            self._close_to(_ENDS.get(tag, set()), _HOLDERS.get(tag, set()))
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
                v for k, v in attrs if v and k in ("class", "id", "role"))).lower())
            self.open.append((tag, self._add([f"tag {tag}", *(f"class {w}" for w in words)], None)))
            self.dropped += tag in _DROPPED
            if not self.dropped:  # what is dropped leaves the text around it in one run
                self.link, self.run = False, None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in _BLOCKS or tag in _DROPPED:
            self._close_to({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.dropped:
            return
        if self.run is None:
            if not data.strip():
                return
            self.run = self._add([], [])
        self.text[self.run].append(data)
        n = len(data.strip())
        self.size[self.run] += n
        self.links[self.run] += n * self.link

    def _finish(self) -> None:
        for i in range(len(self.parent) - 1, 0, -1):
            self.size[self.parent[i]] += self.size[i]
            self.links[self.parent[i]] += self.links[i]
        for i, text in enumerate(self.text):
            kind = "block" if text is None else "text"
            share = 4 * self.links[i] // max(1, self.size[i])
            self.features[i] += [f"{kind} links {share}", f"{kind} size {min(12, self.size[i].bit_length())}"]
            if text is not None:
                self.text[i] = " ".join("".join(text).split())
                self.features[i] += ["ends " + str(self.text[i][-1:] in ".!?…:"),
                                     "in " + self.features[self.parent[i]][0]]


class ContentModel:
    """Weights of features for content, and of a parent and child that differ."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.enters = self.leaves = 0.0  # content below a parent without, and the reverse

    def beliefs(self, page: PageTree) -> tuple[list[float], float, float]:
        """Each node's probability of content, and the expected number of both kinds of change."""
        n, get = len(page.parent), self.weights.get
        own = [sum([get(f, 0.0) for f in features]) for features in page.features]
        # Everything is a log ratio of content to none; up[i] is what node i tells its parent.
        below, up = own[:], [0.0] * n
        for i in range(n - 1, 0, -1):
            up[i] = _log_sum(self.leaves, below[i]) - _log_sum(0.0, self.enters + below[i])
            below[page.parent[i]] += up[i]
        total, enters, leaves = below[:], 0.0, 0.0
        out = [0.0] * n
        out[0] = _sigmoid(total[0])
        for i in range(1, n):
            above = total[page.parent[i]] - up[i]
            total[i] = below[i] + _log_sum(self.enters, above) - _log_sum(0.0, self.leaves + above)
            out[i] = _sigmoid(total[i])
            parts = (0.0, self.enters + below[i], above + self.leaves, above + below[i])
            top = max(parts)
            parts = [math.exp(x - top) for x in parts]
            enters += parts[1] / sum(parts)
            leaves += parts[2] / sum(parts)
        return out, enters, leaves

    def main_text(self, html: str | None) -> str:
        page = PageTree(html or "")
        likely, _, _ = self.beliefs(page)
        return "\n\n".join(t for t, p in zip(page.text, likely) if t and p >= 0.5)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


def train(pages: list[tuple[str, set[str]]], epochs: int = 12, rate: float = 0.4) -> ContentModel:
    """Fit the model on pages given with the texts of their content blocks."""
    model, seen = ContentModel(), {}
    trees = []
    for html, content in pages:
        page = PageTree(html)
        truth = [text is not None and text in content for text in page.text]
        for i in range(len(truth) - 1, 0, -1):
            truth[page.parent[i]] |= truth[i]
        trees.append((page, truth))

    def move(name: str, value: float, slope: float) -> float:
        seen[name] = seen.get(name, 0.1) + slope * slope
        return value + rate * slope / math.sqrt(seen[name])

    for _ in range(epochs):
        for page, truth in trees:
            likely, enters, leaves = model.beliefs(page)
            slopes: dict[str, float] = {}
            for features, is_content, p in zip(page.features, truth, likely):
                for f in features:
                    slopes[f] = slopes.get(f, 0.0) + is_content - p
            for f, slope in slopes.items():
                model.weights[f] = move(f, model.weights.get(f, 0.0), slope)
            changes = [(truth[page.parent[i]], truth[i]) for i in range(1, len(truth))]
            model.enters = move("> enters", model.enters, changes.count((False, True)) - enters)
            model.leaves = move("> leaves", model.leaves, changes.count((True, False)) - leaves)
    return model


#: Names that sites give to what surrounds an article: the tags used for it, then class or id names.
SURROUNDINGS = {
    "menu": ("nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs links topbar tabs"),
    "header": ("header div", "header masthead site-header top banner branding logo"),
    "footer": ("footer div", "footer site-footer bottom copyright legal colophon"),
    "sidebar": ("aside div section", "sidebar side widget related recommended popular trending more-stories rail"),
    "notice": ("div section aside", "notice cookie cookies consent gdpr alert warning message popup modal overlay paywall"),
    "advert": ("div section aside", "ad ads advert advertisement sponsor sponsored promo promotion banner-ad commercial"),
    "form": ("form div", "form search newsletter subscribe signup login contact"),
    "comments": ("section div ol", "comments comment discussion replies responses reply disqus comment-list"),
    "sharing": ("div ul", "share social sharing follow toolbar tags meta byline author"),
}
ARTICLES = ("article main div section", "article content post entry story body text main post-content article-body entry-content")


def _dressed(content: list[str], rest: list[str], rng: random.Random) -> str:
    """A page with ``content`` as its article and ``rest`` spread over its surroundings."""
    def named(names: tuple[str, str], chance: float = 0.85) -> tuple[str, str]:
        tag = rng.choice(names[0].split())
        plain = tag not in ("div", "section", "ul", "ol")
        name = f' {rng.choice(["class", "id"])}="{rng.choice(names[1].split())}"' if rng.random() < (0.4 if plain else chance) else ""
        return f"<{tag}{name}>", f"</{tag}>"

    def around(kind: str) -> str:
        names = SURROUNDINGS[kind]
        start, end = named(names, 1.0)
        parts = [escape(rng.choice(rest)) for _ in range(rng.randint(1, 4))]
        if kind == "menu" or kind == "sidebar" and rng.random() < 0.5:
            items = [f'<li><a href="/">{" ".join(p.split()[:rng.randint(1, 5)])}</a></li>' for p in parts * 2]
            return start + ("".join(items) if start[1:3] in ("ul", "ol") else f'<ul>{"".join(items)}</ul>') + end
        if kind == "form":
            return f'{start}<label>{parts[0][:40]}</label><input name="q"><p>{parts[-1]}</p>{end}'
        tag = "li" if start[1:3] in ("ul", "ol") else rng.choice(["p", "div", "p", ""])
        if tag != "li" and rng.random() < 0.4:
            parts[0] = f"<{(h := rng.choice(['h1', 'h2', 'h3', 'h4']))}>{' '.join(parts[0].split()[:8])}</{h}>"
        return start + "".join(f"<{tag}>{p}</{tag}>" if tag else p + " " for p in parts) + end

    start, end = named(ARTICLES)
    body = []
    for i, text in enumerate(content):
        tag = "h1" if i == 0 and len(text) < 200 else rng.choice(["p"] * 12 + ["h2", "h3", "li", "li", "td", "td", "blockquote", "div", "pre"])
        words = escape(text).split(" ")
        if rng.random() < 0.2:
            at = rng.randrange(len(words))
            words[at] = f'<a href="/">{words[at]}</a>'
        start_of, end_of = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>")}.get(tag, ("", ""))
        body.append(f"{start_of}<{tag}>{' '.join(words)}</{tag}>{end_of}")
        if rng.random() < 0.06:
            body.append(around(rng.choice(["advert", "notice", "sharing", "sidebar", "form"])))
    if rng.random() < 0.25:
        body.append(around("comments"))
    before = [around(k) for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
    after = [around(k) for k in ("comments", "sidebar", "sharing", "advert", "form", "footer", "notice") if rng.random() < 0.5]
    middle = start + "".join(body) + end
    if rng.random() < 0.3:
        middle = f'<div class="{rng.choice(["container", "wrapper", "page", "row", "layout"])}">{middle}{after.pop() if after else ""}</div>'
    return f"<html><head><title>{escape(content[0])}</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>"


#: What stands around made-up articles.
AROUND = ["Home", "News", "About us", "Contact", "Products", "Sign in", "Read more", "Next page", "Related stories", "Privacy policy",
          "Copyright 2020 The Example Company. All rights reserved.", "We use cookies to improve this site.", "Advertisement",
          "Subscribe to our newsletter and never miss a story.", "Follow us", "Search", "Terms of use", "Most popular", "Back to top",
          "Great article, thank you for sharing this with all of us!", "I do not agree with the second part, but it was worth the time."]


def _made_up_article(rng: random.Random) -> list[str]:
    """A title and paragraphs. Their words mean nothing, as the model only sees lengths, links and endings."""
    words = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(n)).capitalize()
    return [words(rng.randint(2, 10)), *(words(rng.randint(4, 90)) + "." for _ in range(rng.randint(2, 9)))]


def labelled_pages(pages: list[str], seed: int = 11, least: int = 50) -> list[tuple[str, set[str]]]:
    """Training pages with their content texts: those of ``pages`` that have an article or main
    element, as they are and again in other layouts. Made-up articles fill up to ``least`` of them."""
    rng, out, blocks = random.Random(seed), [], []
    surroundings = {name for tags, _ in SURROUNDINGS.values() for name in tags.split()} - {"div", "section", "ul", "ol"}
    names = {w for _, words in SURROUNDINGS.values() for w in re.findall("[a-z]+", words)} - {"more", "text", "side", "top"}
    for html in pages:
        page, inside = PageTree(html), [0]
        for i in range(1, len(page.parent)):
            tag = page.features[i][0].removeprefix("tag ") if page.text[i] is None else ""
            around = tag in surroundings or any(f.removeprefix("class ") in names for f in page.features[i][1:] if f[:6] == "class ")
            above = inside[page.parent[i]]
            inside.append(-1 if around or above < 0 else 1 if tag in ("article", "main") else above)
        content = [t for t, k in zip(page.text, inside) if t and k > 0]
        if content:
            out.append((html, set(content)))
            blocks.append((content, [t for t, k in zip(page.text, inside) if t and k < 1]))
    blocks += [(_made_up_article(rng), AROUND) for _ in range(least - len(blocks))]
    rest = [t for _, other in blocks for t in other] or ["Menu"]
    rest += [t for content, _ in blocks for t in content[1:3]]  # comments and adverts read like articles
    for content, _ in blocks * LAYOUTS:
        # Short blocks as well as long ones occur in articles, as cells, items and headings.
        content = [" ".join(t.split()[:rng.randint(1, 6)]) if i and rng.random() < 0.15 else t for i, t in enumerate(content)]
        known = set(content)
        others = [t for t in rng.choices(rest, k=20) if t not in known] or ["Menu"]
        out.append((_dressed(content, others, rng), known))
    return out


def fit_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> ContentModel:
    """Fit the model on about ``sample_pages`` pages of up to ``SAMPLE_CHARS`` characters, chosen by a hash of page_id."""
    usable = pages.filter(F.length("html").between(1, SAMPLE_CHARS))
    every = max(1, usable.count() // sample_pages)
    sample = usable.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("html").limit(2 * sample_pages)
    return train(labelled_pages(sorted(r.html for r in sample.collect())))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """The main text of every page: (page_id, url, text).

    Blocks stand in page order with an empty line between them; white space within a block is one
    space, and character references are decoded. A null or empty page, or one without content, has
    an empty text. Tags may be unclosed or cut off. Columns besides page_id, url and html are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_small([batch]):
                texts = [model.main_text(html) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(pages, fit_pages(pages)).withColumn("n_chars", F.length("text").cast("long"))
