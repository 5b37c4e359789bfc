import time

import pytest

from tillbook.llm.html_text import align, boilerplate, extract_main_text, main_container, main_text, page_wrapper

# Made-up pages for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div id="cookie-notice">We use cookies</div>
<main><article><h1>Story &amp; <i>t</i>ale {n}</h1><p>First   part {n}<br>goes&nbsp;on <a href="x">here</a>.<p>Second {n}, with enough words to be prose.
{more}</article><p>Follow us on all channels</p><section class="comments"><p>Nice {n}!</p></section></main>
<aside>More</aside><form><label>Mail</label></form><script>var a = "</p>{n}";</script><footer>&copy; us</footer></body></html>"""


def expected(n, more=""):
    return "\n".join([f"Story & tale {n}", f"First part {n} goes on here.", f"Second {n}, with enough words to be prose.", *([more] if more else [])])


def test_text_of_templated_pages(spark):
    rows = [(n, f"https://Site.example/{n}", PAGE.format(n=n, more="<ul><li>extra item</ul>" if n % 3 == 0 else ""), 1, 1) for n in range(30)]
    rows += [(100, None, "<p>Alone", 1, 1), (101, "https://empty.example/", None, 1, 1), (102, "x", "", 1, 1), (None, "x", "a < b", 1, 1), (0, rows[0][1], rows[0][2], 1, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int, wrapper int")
    got = extract_main_text(pages).collect()
    assert len(got) == 35
    for r in got:
        if r.page_id is not None and r.page_id < 100:
            assert r.text == expected(r.page_id, "extra item" if r.page_id % 3 == 0 else "")
        assert r.n_chars == len(r.text)
    assert {r.page_id: r.text for r in got if r.page_id is None or r.page_id >= 100} == {100: "Alone", 101: "", 102: "", None: "a < b"}
    assert extract_main_text(pages.limit(0)).collect() == []


def test_alignment_finds_optional_and_repeated_slots():
    one = page_wrapper("<div><h1>A</h1><p>b c</p><p>d e</p></div>")
    two = page_wrapper("<div><h1>A</h1><h2>new</h2><p>f g</p></div>")
    merged = align(one, two)
    assert [(s.path, s.optional, s.repeated) for s in merged] == [("div/h1", False, False), ("div/h2", True, False), ("div/p", False, True)]
    assert main_container(merged) == "div"
    for _ in range(4):
        merged = align(merged, two)
    assert boilerplate(merged) == ["div/h1", "div/h2"]


def test_very_long_and_broken_pages():
    assert main_text("<p>x</p>" * 50_000, "", frozenset()).count("\n") == 49_999
    assert main_text("<div><p>open <b>tags &am", "", frozenset()) == "open tags &am"
    assert main_text("a<script>never closed", "", frozenset()) == "a"


def texts_of_host(spark, htmls):
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate(htmls)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_title_and_lead_beside_the_body_stay(spark):
    # Made-up pages: the last one has nearly all words of the host, in a list.
    pages = [f"<article><h1>Title {n}</h1><p>Lead {n}</p><div class=body><p>{f'word{n} ' * 50}</p><ul><li>item {n}</ul></div></article>" for n in range(8)]
    pages.append(f"<article><h1>Long</h1><ul><li>{'entry ' * 9000}</ul></article>")
    texts = texts_of_host(spark, pages)
    for n in range(8):
        assert texts[n].split("\n") == [f"Title {n}", f"Lead {n}", " ".join([f"word{n}"] * 50), f"item {n}"]
    assert texts[8].startswith("Long\nentry")
    columns = [f"<div class=top><p>Lead {n} of the page</p></div><div class=body><p>{f'word{n} ' * 50}</p></div>" for n in range(8)]
    assert all(text.startswith(f"Lead {n} of the page\nword{n}") for n, text in enumerate(texts_of_host(spark, columns)))


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages: equal copies, and near copies that differ in a counter, among articles of another template.
    copies = ["<div class=post><p>Only text of this page</p></div>"] * 6
    near = [f"<div class=story><p>{'long story ' * 40}</p></div><div class=count>{n}</div>" for n in range(6)]
    others = [f"<div class=news><p>News number {n}</p></div><div class=end>Write to us</div>" for n in range(20)]
    texts = texts_of_host(spark, copies + near + others)
    assert texts[:6] == ["Only text of this page"] * 6
    assert all(text.startswith("long story") for text in texts[6:12])
    assert texts[12:] == [f"News number {n}" for n in range(20)]
    assert all(text.startswith("long story") for text in texts_of_host(spark, near))


def test_a_very_long_page_changes_no_other_page(spark):
    # Made-up pages with a constant line before and one after the text.
    pages = [f"<div><p>Before all texts</p><div class=body>Own text {n}</div><p>After all texts</p></div>" for n in range(12)]
    long_page = "<div><p>Before all texts</p>" + "".join(f"<div class=body>Part {n}</div><pre>code {n}</pre>" for n in range(300)) + "<p>After all texts</p></div>"
    for htmls in (pages, [*pages, long_page], [long_page, *pages]):
        texts = [text for text in texts_of_host(spark, htmls) if not text.startswith("Part")]
        assert texts == [f"Own text {n}" for n in range(12)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="content has-sidebar"><article><h1>A</h1><p>b</p></article><div class=sidebar>no</div></div>', "A\nb"),
        ('<div class="sidebar-right"><p>frame</p><article><p>b</p></article></div>', "frame\nb"),
        ('<article><header class="entry-header"><h1>Title</h1></header><p>b</p></article>', "Title\nb"),
        ('<article><header class=header><h1>Title</h1></header><p>b</p></article><div class=site-footer>no</div>', "Title\nb"),
        ('<h2 id="search-algorithms">Search</h2><h2 id=comments>On comments</h2><p>b</p>', "Search\nOn comments\nb"),
        ('<p title="a > b">Body</p><p title=\'"class=ad" >\'>too</p>', "Body\ntoo"),
        ('<p title="never closed>Body</p>', "Body"),
        ("<form id=aspnet><nav>no</nav><main><p>b</p></main></form><form><p>no</p></form>", "b"),
        ("<main><p>b</p></main><section class=comments><article class=comment><p>no</p></article></section>", "b"),
        ('<div class="ad">no</div><div id="cookie-notice">no</div><div class="main-nav">no</div><div class="adapter">yes</div>', "yes"),
    ],
)
def test_what_is_set_aside(html, text):
    """Made-up pages, each with names that come close to those of other parts of a page."""
    assert main_text(html, "", frozenset()) == text


def test_short_articles_lose_the_notice_too(spark):
    # Made-up pages: a long notice beside articles of five words and of fifty.
    notice = f"<div class=legal>{'terms apply here ' * 60}</div>"
    words = [5 if n % 3 == 0 else 50 for n in range(24)]
    pages = [f"{notice}<div class=body>{f'word{n} ' * count}</div>" for n, count in enumerate(words)]
    assert texts_of_host(spark, pages) == [" ".join([f"word{n}"] * count) for n, count in enumerate(words)]


def test_groups_that_repeat_are_one_group():
    def slots(sections):
        return [(s.path, s.repeated) for s in page_wrapper("<h1>T</h1>" + "<h2>a</h2><p>b</p><p>c</p>" * sections + "<div>end</div>")]

    assert slots(1) == [("h1", False), ("h2", False), ("p", True), ("div", False)]
    assert slots(2) == slots(40) == [("h1", False), ("h2", True), ("p", True), ("div", False)]


def test_long_pages_take_time_in_proportion():
    def seconds(blocks):
        # Made-up pages without any order in their elements.
        pages = ["".join(f"<div class=c{n * n * k % 997}><p>text {n}</p></div>" for n in range(blocks)) for k in (3, 5)]
        start = time.process_time()
        align(page_wrapper(pages[0]), page_wrapper(pages[1]))
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 16 * max(seconds(4000), 0.05)
