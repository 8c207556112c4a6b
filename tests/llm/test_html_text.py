"""Main text of pages that are made up for the test."""

from sentibayes.llm.html_text import extract_text, main_text, page_texts

LONG = "This paragraph, which is long enough, says something about the matter, again and again. " * 3
WANTED = " ".join(LONG.split())


def test_marked_article():
    page = (
        f'<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
        f'<div class="ad">Buy, now, all</div><article><h1>Title &amp; more</h1><p><b>{LONG}<br><p>Short&nbsp;one.</p>'
        f"<ul><li>First<li>Second</ul><!-- <p>no</p> --><p>a &lt;b&gt; c</p></article><footer>&copy; {LONG}"
    )
    assert main_text(page) == f"Title & more\n{WANTED}\nShort one.\nFirst\nSecond\na <b> c"


def test_plain_containers_and_siblings():
    page = (
        f'<body><div id="header">Site, name, here</div><div id="menu"><p>{LONG}</p></div><div class="page">'
        f"<h1>Head</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div>"
        f'<div><a href="x">one, two, three</a></div><div class="comments"><p>{LONG}</p></div></div>'
        f"<form><p>{LONG}</p></form><p style='display: none'>{LONG}</p></body>"
    )
    assert main_text(page) == "\n".join(["Head", WANTED, WANTED, WANTED])


def test_articles_in_marked_elements():
    text = f"<p>{LONG}</p><p>{LONG}</p>"
    wanted = f"{WANTED}\n{WANTED}"
    for start, end in [
        ('<form id="aspnetForm">', "</form>"),
        ('<div class="content has-sidebar">', "</div>"),
        ('<article class="post comments-open">', "</article>"),
        ('<div class="widget">', "</div>"),
        ('<span class="popup">', "</span>"),
    ]:
        menu = '<div class="menu"><a href="x">Home</a></div>'
        assert main_text(f"<body>{start}{menu}<div>{text}</div>{end}</body>") == wanted, start
    comments = f'<div class="comments">{text}{text}</div>'
    assert main_text(f"<body><div>{text}</div>{comments}</body>") == wanted


def test_names_that_only_look_like_marks():
    page = (
        f'<div><article><h2 id="related-work">Related</h2><p>{LONG}</p><h2 id="login">Login</h2>'
        f'<section id="social-history"><p>{LONG}</p></section><div class="table-widget"><p>{LONG}</p></div>'
        '<pre><span class="hljs-comment"># note</span> x = 1</pre><p>He said <a class="related">yes</a> to it.</p>'
        '<p><span class="share"><span>Tweet</span> this</span></p><p>So<span style="display:none">no <span>no</span> no</span>.</p>'
        '<p><span hidden>never <b>seen</b></span></p><div class="site-footer">Foot</div><div class="ad-slot">Buy</div></article></div>'
    )
    wanted = ["Related", WANTED, "Login", WANTED, WANTED, "# note x = 1", "He said yes to it.", "So."]
    assert main_text(page) == "\n".join(wanted)


def test_long_page():
    rows = "".join(f"<p>Line {i}, of many, in a <b>long</b> page.</p>" for i in range(30_000))
    text = main_text(f"<div class='menu'>Menu</div><main>{rows}</main>")
    assert text.count("\n") == 29_999 and text.endswith("Line 29999, of many, in a long page.")


def test_page_texts_counts_code_points(spark, scratch):
    rows = [(1, "u", "<p>a👍 b</p>"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert sorted(map(tuple, page_texts(spark, scratch).collect())) == [(1, "u", "a👍 b", 4), (2, None, "", 0)]


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("only words") == "only words"
    assert main_text("<p>a < b <") == "a < b <"
    assert main_text("<div>" * 3000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, "old"), (1, "<p>x y</p>", "old")], "page_id long, html string, text string")
    out = extract_text(pages)
    assert out.columns == ["page_id", "html", "text"]
    assert sorted(r["text"] for r in out.collect()) == ["", "x y"]
    assert extract_text(pages.filter("false")).collect() == []
