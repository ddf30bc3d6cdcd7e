"""Main text extraction on pages made up for these tests."""

from __future__ import annotations

import pytest

from xsmom.llm import maintext

MENU = '<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two &amp; three</a></li></ul></nav>'
BODY = "<h1>A <b>made-up</b> title</h1><p>First words&nbsp;of  the\n text, with <a href='x>y'>a link</a>.<p>Sec<i>ond</i> &lt;b&gt; one.<br>Still it.</p>"
TEXT = "A made-up title\nFirst words of the text, with a link.\nSecond <b> one. Still it."
LABELLED = f"<html><head><title>No</title><style>p{{x}}</style></head><body>{MENU}<!-- <p>no</p> --><div class='ad'>Buy this now</div><article>{BODY}</article><footer>Made by nobody</footer></body></html>"


@pytest.fixture(scope="module")
def learnt(spark):
    longer = LABELLED.replace("</article>", "<p>Many more words of a made-up text that goes on for a while.</p>" * 20 + "</article>")
    pages = spark.createDataFrame([(longer,)] * 5 + [(None,), ("<p>no label",)], "html string")
    return maintext.learn_scores(pages)


def test_words_score_above_and_tags_below_zero(learnt):
    assert all((x > 0) == (kind == maintext.WORD) for kind, x in learnt.items())
    assert learnt["li"] < learnt["p"] and learnt["footer"] < learnt["h1"]


@pytest.mark.parametrize(
    "html, text",
    [
        (LABELLED, TEXT),
        (LABELLED.replace("article>", "div>"), TEXT),  # the label is no input of the extraction
        (LABELLED.replace("</p></article>", '<div id="comments"><p>I disagree with all of this.</p></div><form>Your mail <input></form></article>'), TEXT),
        (LABELLED.replace("<h1>", '<script>var t = "</p><p>no";</script><header><h1>').replace("</h1>", "</h1></header>"), TEXT),
        (f"<body><form id=all>{BODY}</form>", TEXT),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("text <p class='cut off", "text"),
        (MENU, ""),
        ("<html><body></body></html>", ""),
        (" \n", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text(learnt, html, text):
    assert maintext.main_text(html, learnt) == text


def test_the_best_stretch_is_the_best_of_all():
    pages = ["a b<td>c<td><td>d e f g h<td>i", "a<td>b c d e<td>f g h i j<td><td><td>k l", "<td>a<td>b b<td>c"]
    for html in pages:
        page = list(maintext.pieces(html))
        score = lambda part: sum(len(p.text.split()) if p.kind == maintext.WORD else maintext.TAG_SCORE for p in part)
        best = max((score(page[i:j]), -i) for i in range(len(page)) for j in range(i + 1, len(page) + 1))
        got = maintext.main_text(html, {})
        assert len(got.split()) == max(len([w for p in page[-best[1] : j] for w in p.text.split()]) for j in range(len(page) + 1) if score(page[-best[1] : j]) == best[0])


def test_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    long = "<article>" + "<p>many words</p>" * 60_000 + "</article>"
    deep = "<div>" * 60_000 + "<p>found</p>"
    rows = [(1, "u", LABELLED, "x", "y"), (1, "u", LABELLED, "x", "y"), (None, None, None, None, None), (2, "v", long, "", ""), (3, "w", deep, "", "")]
    got = sorted(maintext.extract(spark.createDataFrame(rows, schema).repartition(3)).collect(), key=lambda r: (r.page_id or 0, r.n_chars))
    assert [tuple(r) for r in got[:3]] == [(None, None, "", 0), (1, "u", TEXT, len(TEXT)), (1, "u", TEXT, len(TEXT))]
    assert got[3].text == "\n".join(["many words"] * 60_000) and got[4].text == "found"
    assert maintext.extract(spark.createDataFrame([], schema)).count() == 0
