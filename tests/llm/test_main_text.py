import html
import random

import pytest

from starfold.llm.main_text import Block, extract_main_text, parse, wrapper_of

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew ä&b <tag> é".split()

# Made-up page templates: T is the title, A the article's blocks, and R text of a page's own that is no part of it.
TEMPLATES = {
    "marked.example.org": '<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul>'
                          '<li><a href=/a>R</a><li><a href=/b>R</a></ul></nav><article><h1>T</h1>A</article>'
                          '<section id="comments"><p>R</p><p>R</p></section><footer>R</footer></body></html>',
    "classes.example.org": '<div class="topMenu-menu"><a href=/>R</a></div><div id=wrap><h1 class=t>T</h1><div class="cookie-notice">'
                           'R</div><div class="x1">A</div><form><p>R</p><input></form><div class=ad>R</div></div><div class="foot footer">R',
    "plain.example.org": '<div><ul><li><a href="/1">R</a></li><li><a href="/2">R</a></li></ul></div><div>'
                         '<h1>T</h1>A</div><div>All rights reserved by the maker of this site</div>',
}


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def make_page(rng, template):
    title, blocks = prose(rng, 5), [prose(rng, rng.randrange(15, 60)) for _ in range(rng.randrange(1, 9))]
    marked_up = []
    for block in blocks:
        text = html.escape(block).replace(" ", rng.choice([" ", "\n  ", "&#32;", " <b>", "<br>"]), 1)
        marked_up.append(rng.choice(["<p>{}</p>", "<p class=lead>{}", "<blockquote><p>{}</blockquote>", "<h2>{}</h2>",
                                     "<ul><li>{}</ul>"]).format(text))
    page = template.replace("T", html.escape(title)).replace(">A<", f">{''.join(marked_up)}<")
    page = page.replace("</h1>A", f"</h1>{''.join(marked_up)}")
    while ">R" in page:
        page = page.replace(">R", ">" + html.escape(prose(rng, 4)), 1)
    return page, " ".join([title, *blocks])


def test_articles_of_several_templates(spark):
    rng = random.Random(7)
    rows, want = [], {}
    for host, template in TEMPLATES.items():
        for i in range(40):
            page, text = make_page(rng, template)
            want[len(rows)] = text
            rows.append((len(rows), f"https://{host}/{i}", page, "x"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(5)
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == want


def test_stored_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert len(got) == pages.count()
    for page in pages.collect():  # these pages all have an article element with simple markup
        article = page.html.split("<article>")[1].split("</article>")[0]
        for tag in ("p", "h1", "br"):
            article = article.replace(f"<{tag}>", " ").replace(f"</{tag}>", " ")
        assert got[page.page_id] == " ".join(html.unescape(article.replace("<b>", "")).split())


def test_copies_on_one_host_keep_their_text(spark):
    page = "<nav>menu</nav><article><h1>Title</h1><p>one text</p><p>another text</p></article>"
    pages = spark.createDataFrame([(i, "http://a.org/", page) for i in range(30)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {"Title one text another text"}


def test_a_template_string_within_articles_is_left_out(spark):
    rng = random.Random(2)
    pages = [(i, "http://a.org/", f"<article><h1>News</h1><p>{'w%d ' % i * 30}</p><p>Read this on paper</p></article>")
             for i in range(12)]
    rng.shuffle(pages)
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    for row in extract_main_text(pages).collect():
        assert row.text == " ".join(["News", *[f"w{row.page_id}"] * 30])


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("no markup at all", "no markup at all"), ("<nav>only a menu</nav>", ""),
    ("<article><p>a < b &amp;&amp; c &#8364; &nbsp; d<!-- x --></article>", "a < b && c € d"),
    ("<article>one<script>if (a < b) '</p>'</script> two<style>p{}", "one two"),
    ("<article><p>un<b>clos</b>ed <p>text <a href='x>y'>link", "unclosed text link"),
    ("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "</article>", "deep"),
    ("<article><p>" + "long " * 200000 + "</article>", " ".join(["long"] * 200000))])
def test_odd_pages(spark, page, text):
    pages = spark.createDataFrame([(1, None, page), (None, "::", page)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == [text, text]


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_streams_align_to_one_expression():
    pages = ["<article><h1>a</h1><p>b</p><p>c</p></article>", "<article><h1>a</h1><p>b</p><ul><li>x</ul><p>c</article>",
             "<article><h1>z</h1><p>b</p></article><aside>d</aside>"]
    wrapper = Block("page")
    wrapper.align(wrapper_of(parse(pages[0])).items, first=True)
    for page in pages[1:]:
        wrapper.merge(wrapper_of(parse(page)))
    assert wrapper.expression() == "<page><article><h1>#</>(<p>#</>+<ul><li>#</></>?)+</><aside>#</>?</>"
