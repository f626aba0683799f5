"""Main text of made-up web pages."""

import time

from tallyframe.llm.wrappers import align, main_text, page_texts, parse, shape

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="with-sidebar">
<header>Site name</header><nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav><!-- an ad --><div class="ad">Buy &amp; save</div>
<article><header><h1>A  title</h1></header><p><b>First &lt;part&gt;<br>goes
on.<p>Second<i>ly</i>.</p><div class="share-buttons">Tweet</div><ul><li>one<li>two</ul><form><input>Sign up</form>
<section id="comments"><p>Nice post!</p></section></article><aside>Related</aside><footer>&copy; Us</footer>"""


def test_article_without_what_surrounds_it():
    assert main_text(ARTICLE) == "A title\nFirst <part> goes on.\nSecondly.\none\ntwo"
    assert main_text("") == main_text("<nav>x</nav>") == main_text("<script>never closed") == ""
    assert main_text("plain 1 < 2 text") == "plain 1 < 2 text"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_alignment_pairs_nodes_in_order():
    written = lambda page: shape(parse(page)[0])
    own = written("<div class=a>x</div><p>1</p><p>2</p><div class=c>z</div>")
    wrapper = written("<div class=a>x</div><div class=b>y</div><p>1</p><div class=c><p>z</p></div>")
    assert align(own, wrapper) == (0, 1, 3, 4)
    assert align(own, own) == (0, 1, 2, 3)


def test_text_that_a_host_repeats_is_dropped(spark):
    page = lambda n, text: f"<div><p>Welcome to our site</p></div>{'<div>' if n % 3 else '<div class=x>'}<p>{text}</p><p>Story {n} went on for long, and then some more.</p></div><div>All rights reserved</div>"
    rows = [(n, f"http://a.example/{n}", page(n, f"Part {n}"), "x") for n in range(12)]
    # Copies of one article don't make its text a template.
    rows += [(20 + n, f"http://b.example/{n}", page(1, "Copy"), "x") for n in range(8)]
    rows += [(40, None, None, "x"), (41, "http://a.example/", "", None), (42, "http://c.example", ARTICLE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in page_texts(pages).collect()}
    story = "Story {0} went on for long, and then some more."
    assert all(got[n] == f"Part {n}\n" + story.format(n) for n in range(12))
    assert got[20] == "Welcome to our site\nCopy\n" + story.format(1) + "\nAll rights reserved"
    assert got[40] == got[41] == "" and got[42].startswith("A title\n")
    assert page_texts(pages.limit(0)).count() == 0


def test_repeated_text_longer_than_the_paragraphs_is_dropped(spark):
    # Made up for the test.
    notice = "Nothing on these pages is advice of any kind, and whoever acts on it does so at their own risk and cost. " * 3
    rows = [(n, f"http://a.example/{n}", f"<div><p>Story {n} was short.</p></div><div><p>{notice}</p></div>") for n in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == {n: f"Story {n} was short." for n in range(8)}


def test_only_hidden_elements_are_left_out():
    shown = ['style="overflow:hidden"', 'class="overflow-hidden"', 'title="the hidden valley"', 'data-x="display: none"', "aria-hidden=false"]
    gone = ["hidden", 'id="a" hidden', "hidden='until-found'", 'style="color:red; display : none"', "HIDDEN class=x", "style=display:none"]
    page = "<article><p>First.</p>{}<p>Last.</p></article>"
    assert [main_text(page.format(f"<div {a}>Text</div>")) for a in shown] == ["First.\nText\nLast."] * len(shown)
    assert [main_text(page.format(f"<div {a}>Text</div>")) for a in gone] == ["First.\nLast."] * len(gone)


def test_titles_and_second_articles_are_kept():
    page = '<header class="site-header">Site</header><article><header class="entry-header"><h1>Title</h1></header><p>Body</p></article><article><p>Short</p></article>'
    assert main_text(page) == "Title\nBody\nShort"


def test_headings_that_all_articles_share_are_kept_and_other_repeated_text_is_not(spark):
    page = "<article><h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} onions</p><h2>Method</h2><p>Boil for {0} hours.</p><p>Tell your friends about this site!</p></article>"
    pages = spark.createDataFrame([(n, "http://a.example/", page.format(n)) for n in range(9)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == {
        n: f"Soup {n}\nIngredients\n{n} onions\nMethod\nBoil for {n} hours." for n in range(9)
    }


def test_only_the_wrapper_tells_content_in_pages_without_telling_names(spark):
    page = "<div><div>Today</div><div>Weather</div></div><div><div>{0} came first.</div><div>Then came {0} again.</div></div><div>Call us any time.</div>"
    pages = spark.createDataFrame([(n, "http://a.example/", page.format(f"No. {n}")) for n in range(6)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == {n: f"No. {n} came first.\nThen came No. {n} again." for n in range(6)}
    assert main_text(page.format("It")).startswith("Today\nWeather\n")


def test_broken_and_long_pages_take_time_in_proportion():
    began = time.process_time()
    for part in ("<a ", '<a "', "<!", "<a '>", "<p>x"):
        main_text(part * (1_000_000 // len(part)))
    blocks = ["<p>a</p>", "<ul><li>b</li></ul>"] * 2000
    own, wrapper = (shape(parse("".join(b))[0]) for b in (blocks, [*blocks[:1500], "<h2>c</h2>", *blocks[1500:]]))
    slots = align(own, wrapper)
    assert -1 not in slots and slots[1] == 1
    assert time.process_time() - began < 20
