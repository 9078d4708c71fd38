from __future__ import annotations

from cardiolake.llm.html_text import extract_text, main_text


def test_messy_markup():
    page = """<!doctype html><title>T</title><body class="has-sidebar"><script>var a="</p><p>no";</script><nav><a>Menu</a></nav>
      <div class="content with-menu"><article><header><h1>Head &amp;amp; tail</h1></header><p>One<br>two <b>three<p>Four&nbsp; five
      <aside>no</aside><ul><li>a<li>b</ul><form>no</form><div class="share-bar">no</div></article>
      <section id="comments"><article class="comment">A reader comments at great length, longer than all of the article is.</article></section>
      </div><footer>no"""
    assert main_text(page) == "Head &amp; tail\n\nOne two three\n\nFour five\n\na\n\nb"


def test_all_articles_and_their_introduction_are_read():
    assert main_text("<body><article><p>One</article><p>no<article><p>Two, longer</article>") == "One\n\nTwo, longer"
    assert main_text("<main><p>Before<article><p>One</article><article><p>Two</article></main><p>no") == "Before\n\nOne\n\nTwo"


def test_odd_markup_never_fails():
    for page in (None, "", "<", "a < b", "<p", "</p>", "<!-- open", '<a href="x>y', "<script>never closed", "<div>" * 5000 + "x"):
        assert isinstance(main_text(page), str)
    assert main_text("plain &lt;text&gt;") == "plain <text>"


def test_templates_are_learned_per_host(spark):
    def page(n: int, host: str) -> tuple:
        return n, f"http://{host}/p{n}", f"<body><div><p>Top of {host}</p></div><p>Story {n}</p><div>Same words</div></body>"

    rows = [page(n, "a.example") for n in range(6)] + [page(10, "b.example"), (11, None, None), (12, "http://a.example/", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    out = {r["page_id"]: r for r in extract_text(pages).collect()}
    assert len(out) == len(rows)
    assert [out[n]["text"] for n in range(6)] == [f"Story {n}" for n in range(6)]
    assert out[10]["text"] == "Top of b.example\n\nStory 10\n\nSame words"  # one page shows no template
    assert (out[11]["text"], out[12]["text"], out[0]["n_chars"]) == ("", "", 7)


def test_copies_of_a_page_are_no_template(spark):
    rows = [(n, "http://a.example/x", "<body><p>Only this</p></body>") for n in range(9)]
    out = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["text"] for r in out} == {"Only this"} and len(out) == 9


def test_templates_go_inside_articles_but_near_copies_stay(spark):
    def page(n: int, story: str) -> tuple:
        return n, f"http://a.example/{n}", (f"<body><article><h1>Title {n}</h1><div class='x1'>{story}</div>"
                                            "<div class='x2'>Tell your friends</div><p>The end</p></article></body>")

    long = "<p>A story that was published again under other titles, word for word.</p>"
    rows = [page(n, f"<p>Story {n} is told here and nowhere else.</p>") for n in range(4)] + [page(n, long) for n in range(4, 9)]
    out = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert out[0] == "Title 0\n\nStory 0 is told here and nowhere else.\n\nThe end"
    assert out[8] == "Title 8\n\nA story that was published again under other titles, word for word.\n\nThe end"


def test_pages_without_an_article_keep_what_near_copies_share(spark):
    shared = "".join(f"<p>Paragraph {k} of a text that stands on several pages of this host.</p>" for k in range(4))
    rows = [(n, f"http://a.example/{n}", f"<body>{shared}<p>Version {n}</p></body>") for n in range(5)]
    out = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert all(r["text"].count("Paragraph") == 4 for r in out)


def test_names_take_no_text_of_articles():
    text = "<p>A long enough text of the page that readers came for.</p>"
    assert main_text(f'<article class="post type-post comments-open">{text}</article>').startswith("A long")
    page = f"""<main>{text}<h2 id="related-work">Related work</h2><section id="search-methods"><p>We search.</p></section>
      <section id="search"><p>And search.</p></section><div class="ad-free-reading"><p>No adverts</p></div>
      <div class="ad-slot">no</div><div class="share-bar big">no</div><div id="cookie_notice">no</div></main>"""
    assert main_text(page).split("\n\n")[1:] == ["Related work", "We search.", "And search.", "No adverts"]
    assert main_text(f"<body><div class='content banner'>{text * 3}</div><p>More</p>").count("A long") == 3
    assert main_text(f"<article><p>Short</p><div class='comments-area'>{text * 9}</div></article>") == "Short"


def test_menus_and_adverts_go_by_their_counts_alone_and_shared_lists_stay(spark):
    def steps(n: int) -> str:
        return " ".join(f"In step {k} the pot of recipe {n} is stirred." for k in range(9))

    flour = "<ul><li>200 g of flour</li><li>2 eggs</li></ul>"
    rows = [(n, f"http://food.example/{n}", f"""<body><div class="q1"><a href="/a">Starters</a> <a href="/b">Mains</a></div>
             <article><h1>Recipe {n}</h1>{flour}<div class="q2">Buy our pans</div><ul><li><a href="/s">Send to a friend</a></li></ul>
             <p>{steps(n)}</p></article><div class="q3">All rights reserved</div></body>""") for n in range(5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r["text"] for r in extract_text(pages).collect()} == {
        f"Recipe {n}\n\n200 g of flour\n\n2 eggs\n\n{steps(n)}" for n in range(5)}
