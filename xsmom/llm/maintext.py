"""The main text of web pages, by the maximum-scoring subsequence of their words and tags.

A page is read as a sequence of words and tags. Words score above zero, tags
below: how much is learnt from pages that label their own content with an
``article`` element, by how often each tag stands in and outside of it. One scan
finds the stretch with the highest sum, which begins and ends where tags
outweigh words. Elements that are by their nature not content (menus, forms,
scripts, ...) add no words, and are left out of the stretch where they lie in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import read

# Elements whose content is no text of the page.
HIDDEN = "script style noscript template iframe svg select textarea title"
# Elements and class, id or role names that mark what surrounds the content.
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus"
    " footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Tags inside a line of text; all others end a block. A line break is white space.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# A tag of these ends an open one of its kind.
ENDS_ITSELF = frozenset("p li dt dd td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Scores of what no labelled page shows, and the least that a word or a tag counts.
WORD_SCORE, TAG_SCORE, LEAST = 1.0, -3.25, 0.01
WORD = ""

MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<hidden>{"|".join(HIDDEN.split())})(?=[\s/>])[^>]*(?<!/)> .*? (?:</(?P=hidden)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*) (?P<rest>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+) (?:>|\Z)
    | </?[a-z!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Piece(NamedTuple):
    """A tag (its name), or text (WORD) with the number of its block, and whether it is beside the content."""

    kind: str
    text: str
    block: int
    aside: bool
    labelled: bool


def _is_aside(name: str, rest: str, around: Counter) -> bool:
    """Whether an element is beside the content, given the elements around it.

    The header of an article belongs to it, and a form may hold the whole page.
    """
    within = around["article"] or around["main"]
    if name in ASIDE_TAGS and not (within and name == "header") and not (name == "form" and around.total() == around["html"] + around["body"]):
        return True
    if not rest or name in ("article", "main", "html", "body"):
        return False
    words = [set(re.split(r"[^a-z0-9]+", "".join(m).lower())) for m in NAMES.findall(rest)]
    return any(w & ASIDE_NAMES and not w & {"has", "no", "with", "without"} for w in words)


def pieces(html: str) -> Iterator[Piece]:
    """The tags and texts of a page in order, with what elements around them say."""
    stack: list[tuple[str, bool]] = []  # open elements, and whether they are beside the content
    around: Counter = Counter()
    at = block = asides = 0

    def close() -> str:
        nonlocal asides
        name, aside = stack.pop()
        around[name] -= 1
        asides -= aside
        return name

    for m in MARKUP.finditer(html):
        if m.start() > at:
            yield Piece(WORD, html[at : m.start()], block, asides > 0, around["article"] > 0)
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            yield Piece(WORD, " ", block, asides > 0, around["article"] > 0)
        elif name not in INLINE and name:
            block += 1
        if name and m["close"]:
            yield Piece(name, "", block, asides > 0, around["article"] > 0)
            while around[name] and close() != name:
                pass
        elif name:
            if stack and stack[-1][0] == name and name in ENDS_ITSELF:
                close()
            aside = _is_aside(name, m["rest"], around)
            # Elements within a line matter only if they, or others of their name around them, are beside the content.
            if name not in VOID and not m["rest"].endswith("/") and (name not in INLINE or aside or around[name]):
                stack.append((name, aside))
                around[name] += 1
                asides += aside
            yield Piece(name, "", block, asides > 0, around["article"] > 0)
    if at < len(html):
        yield Piece(WORD, html[at:], block, asides > 0, around["article"] > 0)


def label_counts(html: str) -> Counter:
    """(kind, in the labelled content) -> words or tags of a page; nothing if it labels none."""
    found: Counter = Counter()
    for p in pieces(html):
        found[p.kind, p.labelled] += len(p.text.split()) if p.kind == WORD else 1
    return found if found["article", True] else Counter()


def learn_scores(pages: DataFrame) -> dict[str, float]:
    """Scores of words (under WORD) and of each tag: the log odds of standing in labelled content.

    Counts over all pages. The driver receives two numbers for each HTML tag in
    use; tags that are not of HTML's own kind are counted as one.
    """
    known = INLINE | VOID | ASIDE_TAGS | frozenset("article main body html head div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th td caption blockquote pre figure figcaption hr address details summary center".split())

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for html in batch["html"]:
                for (kind, inside), n in label_counts(html.as_py() or "").items():
                    total[kind if kind in known or kind == WORD else "other", inside] += n
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in total], pa.string()), pa.array([i for _, i in total], pa.bool_()), pa.array(list(total.values()), pa.int64())], names=["kind", "inside", "n"])

    counts = pages.select("html").mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inner"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outer"))
    odds = {r.kind: log((r.inner + 1) / (r.outer + 1)) for r in counts.collect()}
    return {k: max(LEAST, x) if k == WORD else min(-LEAST, x) for k, x in odds.items()}


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The blocks of the best stretch of a page, a line each, with white space as single spaces.

    Empty where no stretch scores above zero, so also for null and empty pages.
    """
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    other = scores.get("other", TAG_SCORE)
    word = scores.get(WORD, WORD_SCORE)
    page = list(pieces(html or ""))
    for i, p in enumerate(page):
        if p.kind != WORD:
            total += scores.get(p.kind, other)
        elif not p.aside:
            total += word * len(p.text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best[0]:
            best = (total, start, i + 1)
    blocks: dict[int, list[str]] = {}
    for p in page[best[1] : best[2]]:
        if p.kind == WORD and not p.aside:
            blocks.setdefault(p.block, []).append(p.text)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """page_id, url, main text and its length in code points of every page.

    ``scores`` are learnt from the pages themselves if not given. Rows are taken
    one by one, so repeated rows and missing identifiers stay as they are; null
    and empty pages have an empty text. An empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(learn_scores(pages) if scores is None else scores)

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), shared.value) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def extract_table(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the table ``pages``."""
    return extract(read(spark, folder, "pages"))
