"""Made-up pages: what surrounds the article goes, every block of the article stays."""

import itertools
import random
import time

import pytest

from coinweave.llm.html_extraction import FlowNetwork, extract_text, main_text

LONG = "A sentence that is long enough to look like running text, with commas, and words."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html><head><title>T</title></head></html>", ""),
    (f"<nav><a href=x>Home</a></nav><article><h1>Head &amp; more</h1><p><b>{LONG}<br><p>Te.</article><footer>f</footer>", f"Head & more\n{LONG}\nTe."),
    (f"""<body class="has-sidebar"><header><p>{LONG}</p></header><main><p>x  y\n z</p><form><p>{LONG}</p></form><p>one<i>two</i></p></main>
      <aside><p>{LONG}</p></aside></body>""", "x y z\nonetwo"),
    (f"""<div id="cookie-notice"><p>{LONG}</p></div><div class='content'><p>{LONG}</p><div class="ad">{LONG}</div><ul><li>short</li></ul>
      <section class="comments"><article><p>{LONG}</p></article></section></div>""", f"{LONG}\nshort"),
    (f"<div><p>{LONG} {LONG}</p><p>Ok.</p><p>{LONG} {LONG}</p></div><div><a href=a>{LONG}</a></div>", f"{LONG} {LONG}\nOk.\n{LONG} {LONG}"),
    (f"""<article><script>var t="</p><p>no";</script><style>p{{}}</style><!-- <p>no</p> --><p title="a > b">1 &lt; 2&nbsp;&#233;</p></article>""", "1 < 2 é"),
    ("<article><p>never closed", "never closed"), ("<article>a < b and <p>c", "a < b and\nc"),
    ("<article><header><h1>Head</h1></header><table><tr><td>a<td>b</td></tr></table></article>", "Head\na b"),
])
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("wrapper", [
    '<div style="overflow:hidden">', '<div aria-hidden="false">', '<div data-id="sidebar">', '<div class="layout with-sidebar">', '<div class="no-comments">',
    '<form method="post" action="./page.aspx">', '<div class="sidebar-layout">'])
def test_wrappers_keep_the_article(wrapper):
    tag = wrapper[1:].split()[0]
    inner = f"<nav><a href=x>Home</a></nav><article><p>{LONG}</p><p>{LONG}</p></article><aside><p>{LONG}</p></aside>"
    assert main_text(f"<body>{wrapper}{inner}</{tag}></body>") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("name", ["related-work", "share-price", "social-history", "notice-period", "searchResults2024 theory-of-ads"])
def test_sections_named_like_surroundings_stay(name):
    assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div></article>') == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("name", ["ad", "cookie-notice", "site-footer", "relatedPosts", "share-buttons js", "comments-area"])
def test_surroundings_inside_an_article_go(name):
    assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div></article>') == LONG


def test_long_running_text_outweighs_a_name():
    assert main_text(f'<article><p>{LONG}</p><div class="notice">{LONG * 60}</div></article>') == f"{LONG}\n{LONG * 60}"


def test_formulas_are_text():
    page = "<article><p>The formula <math><mi>x</mi> <mo>=</mo> <mn>2</mn><annotation>x=2</annotation></math> holds</p></article>"
    assert main_text(page) == "The formula x = 2 holds"


@pytest.mark.parametrize("page", [
    "<article>" + "<a " * 350_000, "<div>" * 100_000 + "</p>" * 200_000 + LONG, "<p title='" * 100_000, "<svg>" * 200_000, "<!--" * 250_000, "<i>" * 300_000])
def test_hostile_pages_take_linear_time(page):
    started = time.process_time()
    main_text(page)
    assert time.process_time() - started < 20


def test_article_in_a_small_wrapper_is_left_to_the_cut():
    page = f"<main><p>{LONG * 5}</p></main><div class='widget'><article><p>{LONG}</p></article><p>{LONG}</p></div>"
    assert main_text(page) == f"{LONG * 5}\n{LONG}"
    assert main_text(f"<div hidden><article><p>{LONG}</p></article></div><div class='comments'><article><p>{LONG}</p></article></div>") == ""


def test_minimum_cut_equals_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 7)
        cost = [(rng.randrange(9), rng.randrange(9)) for _ in range(n)]
        smooth = [(a, b, rng.randrange(5)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        net = FlowNetwork(n + 2)
        for i, (a, b) in enumerate(cost, 2):
            net.join(0, i, a)
            net.join(i, 1, b)
        for a, b, w in smooth:
            net.join(a + 2, b + 2, w, w)

        def price(labels):
            return sum(c[labels[i]] for i, c in enumerate(cost)) + sum(w for a, b, w in smooth if labels[a] != labels[b])

        assert price(net.source_side()[2:]) == min(map(price, itertools.product([False, True], repeat=n)))


def test_many_blocks_and_odd_rows(spark):
    page = "<article>" + f"<p>{LONG}</p><div class=ad>x</div>" * 5000 + "</article>"
    df = spark.createDataFrame([(1, page, "old"), (1, page, "old"), (2, None, None)], "page_id long, html string, text string")
    got = extract_text(df).collect()
    assert [r.text for r in got] == ["\n".join([LONG] * 5000)] * 2 + [""]
    assert extract_text(df.limit(0)).count() == 0
