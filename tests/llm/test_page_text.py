"""Main text of hand-written pages."""

from adherex.llm.page_text import main_text, text_blocks

LONG = "This is a long sentence, with several parts; it goes on, and on, until it ends at last."

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu, one</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies, as everybody does, and this notice is quite long. Agree?</div>
<article><header><h1>Title &amp;  more</h1></header><p><b>%s<br>next&nbsp;line<p>Second
 <i>para</i>graph, it is.</p><div class="ad">Buy!</div><table><tr><td>Cell one.<td>Cell two.</table><ul><li>Item<li>Last</ul></article>
<aside>Other texts, which are long. %s</aside><section id="comments"><p>%s</p></section>
<form><p>%s</p></form><footer>&copy; Site, all rights.</footer></body></html>""" % ((LONG,) * 4)

TEXT = f"Title & more\n{LONG} next line\nSecond paragraph, it is.\nCell one.\nCell two.\nItem\nLast"


def test_article_of_every_page(spark):
    plain = f"<div class=content><p>{LONG}</p><p>{LONG} again.</p></div><div class=links><span>one</span></div><div class=links>x</div>"
    rows = [(1, "u", PAGE), (2, "u", plain), (3, None, None), (4, "u", ""), (5, "u", "<p"), (6, "u", "<nav>only</nav>"), (1, "u", PAGE)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").repartition(3)
    got = main_text(df).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert texts == {1: TEXT, 2: f"{LONG}\n{LONG} again.", 3: "", 4: "", 5: "", 6: ""}


def test_rare_path_among_very_many_is_judged_by_its_own_ratio(spark):
    letters = str.maketrans("0123456789", "qrstuvwxyz")
    short = "".join(f"<section class={str(i).translate(letters)}><p>x</section>" for i in range(50_001))
    rows = [(1, "u", short * 2), (2, "u", f"<article>{f'<p>{LONG}' * 5000}</article>"), (3, "u", f"<section class=story><p>{LONG}</section>")]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got if r.page_id != 2} == {1: "", 3: LONG}


def test_element_named_like_a_menu_can_hold_the_article(spark):
    comments = f"<div class=comments><p>{LONG} No!</div>"
    pages = [
        f"<div class='layout has-sidebar'><article><p>{LONG}</article><div class=sidebar><p>{LONG}</div></div>",
        f"<div class='page sidebar'><h1>The title of this page</h1><article><p>{LONG}</article>{comments}</div>",
        f"<div class='post no-comments'><p>{LONG}</div>{comments}",
        f"<div class='post social'><p>{LONG}{comments}</div>",
        f"<article><p>{LONG} <a class=share>Share</a></article><section id=comments><article class=comment><p>{LONG}</article></section>",
        "<div class=cookies>We use cookies.</div>",
    ]
    df = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(df).collect()} == {0: LONG, 1: f"The title of this page\n{LONG}", 2: LONG, 3: LONG, 4: LONG, 5: ""}


def test_short_blocks_of_an_article_stay(spark):
    long = " ".join([LONG] * 4)
    lists = "<ul><li>Yes<li>No</ul><table><tr><td>1<td>2</table>"
    pages = [
        f"<body><div class=links><div>Home</div></div><article><p>{long}</p>{lists}</article>",
        f"<body><div class=links><div>Home</div></div><div class=text><p>{long}</p><div>{lists}</div></div>",
        f"<body><article><div class=part><p>{long}</p></div>{lists}</article>",
    ]
    df = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in main_text(df).collect()} == {f"{long}\nYes\nNo\n1\n2"}


def test_forms_buttons_and_comments_of_ordinary_pages(spark):
    more = f"{LONG} More of it, too."
    pages = {
        f"<form id=aspnet><div class=page><p>{LONG}</p></div><input></form>": LONG,
        f"<form id=aspnet><nav>Menu</nav><article><p>{LONG}</article><div class=foot>x</div></form>": LONG,
        f"<article><p>{LONG} Press <button>Save</button> to keep it. <button>Share</button></p><button>Print</button></article>": f"{LONG} Press Save to keep it.",
        f"<div class=post><p>{LONG}</div><ol class=commentlist><li><p>{more}</ol>": LONG,
        f"<div class=post><p>{LONG}</div><div id=discussion><p>{more}</div>": LONG,
        f"<h1>The title of it</h1><article><p>{LONG}</article><div class=voices><p>{more}</div>": f"The title of it\n{LONG}",
        f"<div class='post commentary'><p>{LONG}</div>": LONG,
        f"<div class='a b c story'><p>{LONG}</div><div class='a b c menu'><p>{more}</div>": LONG,
    }
    df = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(df).collect()} == dict(enumerate(pages.values()))


def test_very_deep_and_unclosed_markup():
    assert text_blocks("<div>" * 3000 + "deep" + "</p>" * 100)[0][1] == "deep"


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
