"""Main text of made-up web pages, and minimum cuts against all possible cuts."""

from __future__ import annotations

import itertools
import random

import pytest

from tickerlake.llm import main_text
from tickerlake.llm.main_text import TextModel

PROSE = "The river rose for nine days before the first bridge gave way, and nobody had counted on that."
ARTICLE = f"""<h1>High &amp; dry</h1><p>{PROSE}<p>A <b>bold</b>&nbsp;claim &lt;here&gt;.<br>Next
   line.</p><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><p>Yes.</p>"""
TEXT = f"High & dry\n{PROSE}\nA bold claim <here>. Next line.\none\ntwo\na\nb\nYes."
AROUND = f"""<nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><div class="cookie-notice">{PROSE}</div>
 <aside><h3>More</h3><p>{PROSE}</p></aside>"""
AFTER = f"""<section id="comments"><h2>Comments</h2><article class="comment"><p>{PROSE}</p></article></section>
 <form action=/s><label>Mail</label><input name=q><button>Go</button></form><footer>&copy; us</footer>"""


def _page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>a='</p>'</script></head><body>{body}</body></html>"


PAGES = {
    "marked": (_page(f"{AROUND}<article>{ARTICLE}</article>{AFTER}"), TEXT),
    "wrapped": (_page(f'<div class="page with-sidebar">{AROUND}<article>{ARTICLE}</article>{AFTER}</div>'), TEXT),
    "interrupted": (
        _page(f'<main><header><h1>Up</h1></header><p>{PROSE}</p><div class="ad">{PROSE}</div><p>End.</p>{AFTER}</main>'),
        f"Up\n{PROSE}\nEnd.",
    ),
    "unmarked": (
        _page(f'<div id="menu"><a href=/>Home</a></div><div class="story"><h1>Up</h1><p>{PROSE}</p><p>{PROSE}</p></div>{AFTER}'),
        f"Up\n{PROSE}\n{PROSE}",
    ),
    "cut off": (f"<body><article><p>{PROSE}</p><p>Cut <i>off</i> he<a href='", f"{PROSE}\nCut off he"),
    "upper case": (f"<BODY><ARTICLE><P CLASS='x'>{PROSE}</P><!-- <p>no</p> --><NOSCRIPT>no</NOSCRIPT></ARTICLE>", PROSE),
    "hidden": (f'<article><p>{PROSE}</p><p style="display: none">no</p><p hidden>no</p></article>', PROSE),
    "inside a line": (f"<article><p>{PROSE} <script>no()</script>and <img src=x>on.</p></article>", f"{PROSE} and on."),
    "deep": ("<article>" + "<div>" * 3000 + PROSE + "</div>" * 3000, PROSE),
    "long": (f"<article>{f'<p>{PROSE}</p>' * 5000}</article>", "\n".join([PROSE] * 5000)),
    "menu only": (_page("<nav><a href=/>Home</a></nav>"), ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, text = PAGES[name]
    assert main_text.main_text(html, TextModel()) == text


def test_learned_model(spark):
    """A model learned from marked pages judges all pages alike, also those without any mark."""
    rows = [(n, html, "x", n) for n, (html, _) in enumerate(PAGES.values())]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id int, html string, text string, n_chars int")
    found = main_text.extract_main_text(pages, main_text.fit_text_model(pages)).collect()
    texts = [t for _, t in PAGES.values()]
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r.text, r.n_chars) == (texts[r.page_id], len(texts[r.page_id])), list(PAGES)[r.page_id]


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id int, html string")
    assert main_text.fit_text_model(pages) == main_text.fit_text_model(pages.limit(0)) == TextModel()
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_minimum_cut():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 8)
        gains = [rng.randint(-9, 9) for _ in range(n)]
        bonds = [(a, b, rng.randint(0, 9)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            cut = sum(w for a, b, w in bonds if side[a] != side[b])
            return cut + sum(abs(g) for g, kept in zip(gains, side, strict=True) if (g > 0) != kept and g)

        best = min(map(cost, itertools.product((True, False), repeat=n)))
        assert cost(main_text.content_side(gains, bonds)) == best
