import html
import os
import re

from pyspark.sql import functions as F

from strideline.llm.html_text import default_tree, extract_text, main_text, page_texts

TREE = default_tree()
LONG = "This paragraph has enough ordinary words to be read as the text of an article, with a second clause for good measure."

# Pages below are made up for the tests.
PAGES = [
    (f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><a href=/>Home</a> Site name</header><nav><ul><li><a href=a>One</a>
     <li><a href=b>Two</a></ul></nav><div class="cookie-notice">We use cookies. <button>OK</button></div><main><article><header><h1>The &amp; title</h1>
     </header><p>Short.</p><p>{LONG} <a href=x>link</a><br>end<ul><li>first</li><li>second</li></ul><form><p>Your mail</p><input></form>
     <section id="comments"><h2>Comments</h2><p>{LONG}</p></section></article></main><aside><p>{LONG}</p></aside>
     <footer>&copy; someone</footer></body></html>""", ["The & title", "Short.", f"{LONG} link end", "first", "second"]),
    (f"""<body><div id=menu><a href=a>One</a><div><a>Two</a></div></div><div><h1>Heading of a page</h1><div>{LONG}</div><!-- <p>no</p> -->
     <p>{LONG}</p></div><div class="sidebar">{LONG}</div><script>if (a<b) "<p>x</p>"</script>""", ["Heading of a page", LONG, LONG]),
    ("<nav><a>only a menu</a></nav>", []), ("", []), ("<", ["<"][:0]), ("<article><p>cut in a ta</p><p cla", ["cut in a ta"]),
]


def test_made_up_pages():
    for page, blocks in PAGES:
        assert main_text(page, TREE).split("\n\n") == (blocks or [""]), page


def test_skipped_elements_leave_the_rest():
    whole = f"<article><p>{LONG}</p>%s<p>{LONG}</p></article><footer><svg><text>icon</text></svg><button>Go</button></footer>"
    for inner in ('<svg width="5" />', "<svg/>", "<math/>", "<svg><svg><text>a</text></svg><text>b</text></svg>", "<svg><title/><style/><path d='M0 0'/></svg>",
                  "<button>", "<div><button></div>", "<object data=x>", "<iframe src=x>", "<noscript><a href=x>no</noscript>", "<svg width=5/>", "<template>"):
        assert main_text(whole % inner, TREE) == f"{LONG}\n\n{LONG}", inner
    assert main_text(f"<head><title>T</title><meta charset=utf-8><article><p>{LONG}</p>", TREE) == LONG


def test_names_do_not_hide_the_article():
    article = f"<p>{LONG}</p><p>{LONG}</p>"
    other = f'<div class="sidebar"><article><p>{LONG}</p></article></div>'
    for page in (f'<div class="content-sidebar-wrap"><div>{article}</div></div>', f'<div class="has-sidebar"><article>{article}</article></div>',
                 f'<article class="no-comments">{article}</article>', f'<div id=search><div class="widget"><main>{article}</main></div></div>',
                 f'<article class="social">{article}</article>', f'{other}<div class="widget"><article>{article}</article></div>{other}',
                 f'<main>{article}<section id="comments"><p>{LONG}</p></section></main>', f'<div>{article}</div><div class="siteFooter related_posts">{LONG}</div>'):
        assert main_text(page, TREE) == f"{LONG}\n\n{LONG}", page


def test_long_comments_stay_out():
    article, comment = f"<p>{LONG}</p><p>{LONG}</p>", f"<p>{LONG}</p>" * 9
    for page in (f'<main><article>{article}</article><section id="comments"><article class="comment">{comment}</article></section></main>',
                 f'<article>{article}</article><article class="comment">{comment}</article>', f'<div>{article}</div><div class="user-comment">{comment}</div>',
                 f'<article class="comments-open">{article}</article><ol><li id="comment-17"><article>{comment}</article></ol>',
                 f'<article class="has-comments">{article}<div class="reader_comments">{comment}</div></article>'):
        assert main_text(page, TREE) == f"{LONG}\n\n{LONG}", page


def test_a_form_around_the_page_hides_nothing():
    article = f"<p>{LONG}</p><p>{LONG}</p>"
    for page in (f'<form id="aspnetForm" class="search"><nav><a href=a>One</a></nav><div>{article}</div><footer>{LONG}</footer></form>',
                 f"<form><main>{article}</main><aside>{LONG * 9}</aside></form><footer>{LONG * 30}</footer>", f"<form><article>{article}</article></form>",
                 f"<article>{article}<form><p>{LONG}</p><input></form></article>"):
        assert main_text(page, TREE) == f"{LONG}\n\n{LONG}", page


def test_rows(spark):
    rows = [(1, "u", None), (1, "u", None), (None, None, PAGES[0][0]), (2, "v", "<article>" + "<p>word</p>" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = {(r.page_id, r.text) for r in extract_text(pages).collect()}
    assert got == {(1, ""), (None, "\n\n".join(PAGES[0][1])), (2, "\n\n".join(["word"] * 50_000))}
    assert extract_text(pages.limit(0)).collect() == []


def test_articles_of_the_table(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for row in page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", p)).split()) for p in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(p for p in parts if p) and row.n_chars == len(row.text)
