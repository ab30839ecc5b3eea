from spreadlens.llm import html


def page(body, item="one"):
    return (f"<!DOCTYPE html><html><head><title>{item}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/x'>{item}</a></li>"
            f"<li>two</li></ul></nav><script>var t='</p>';</script><div class=\"ad\">buy {item}</div>{body}"
            "<footer>&copy; someone</footer></body></html>")


def test_articles_without_their_frame(spark):
    rows = [(i, "http://a.com/", page(f"<article><h1>T{i} &amp; &eacute;</h1>" + f"<p>x <b>b</b>old\n\n {i}.<br>next" * (i + 1)
                                      + "<div class='comments'><p>nice</p></div><form>mail</form></article>", str(i))) for i in range(5)]
    rows += [(10, None, None), (11, "http://a.com/", ""), (12, "http://b.com/", page("<article>only &lt;one&gt; page")),
             (13, "http://a.com/", "<article><p>" + "long " * 50_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in html.main_text(df).collect()}
    for i in range(5):
        assert got[i] == f"T{i} & é" + f" x bold {i}. next" * (i + 1)
    assert got[10] == got[11] == "" and got[12] == "only <one> page"
    assert got[13] == ("long " * 50_000).strip()


def test_classes_of_the_page_do_not_hide_its_article(spark):
    """Classes of the body or the article may name parts that the page has."""
    body = lambda i: (f"<body class='has-sidebar nav-open'><div class='sidebar'>links</div><main class='menu-below'><article class='social-policy'><p>story {i}</p>"
                      "<article class='comment'><p>nice</p></article></article></main></body>")
    rows = [(i, "http://e.com/", body(i)) for i in range(3)]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}" for i in range(3)}


def test_slots_are_the_content_where_there_is_no_article(spark):
    rows = [(i, "http://c.com/", page(f"<div class='top'>Welcome to our site</div><div class='x'><p>story {i}</p>"
                                      + "<p>more</p>" * (i % 3) + "</div>" + "<div class='y'>extra %d</div>" % i * (i % 2))) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert got[i] == " ".join([f"story {i}", *["more"] * (i % 3), *[f"extra {i}"] * (i % 2)])


def test_pages_without_an_article_keep_their_text_beside_one_with(spark):
    rows = [(i, None, page(f"<div class='x'><p>story {i}</p></div>")) for i in range(4)] + [(4, None, page("<article><p>long read</article>"))]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"story {i}" for i in range(4)}, 4: "long read"}


def test_only_texts_that_different_pages_share_are_frame(spark):
    top = "<div class='top'>Welcome</div>"
    rows = [(i, "http://copies.com/", page("<div class='x'><p>one story</p></div>", str(i))) for i in range(3)]
    rows += [(10 + i, "http://d.com/", page(f"{top}<div class='x'><p>story {i}</p>" + "<blockquote>a quote</blockquote>" * (i == 2) + "</div>"))
             for i in range(4)]
    got = {r["page_id"]: r["text"] for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "one story" for i in range(3)}, 10: "story 0", 11: "story 1", 12: "story 2 a quote", 13: "story 3"}


def test_wrapper_has_optional_and_repeated_groups():
    one = html.folded("<div><p>a<p>b<p>c</div>")
    two = html.folded("<div><p>a</div><ul><li>z</ul>")
    wrapper = html.align(one, two)
    assert [n.key for n in wrapper if n.body] == ["(<div#p)+"]
    assert {n.key for n in wrapper if n.optional} == {"<ul#li", "<ul"}
    assert html.unpacked(html.packed(wrapper)) == wrapper


def test_empty_table(spark):
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
