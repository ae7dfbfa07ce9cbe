from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow.llm.html_extraction import extract_text, main_text

# A made-up page with everything around the article that has to go.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- gone -->
<div class="cookie-notice">We use cookies, please accept them all before you read on, thank you very much.</div>
<article><h1>Caf&eacute; &amp; bar</h1><p><b>Bo</b>ld   text<br>next
line<p>Ok.</p><aside>Related</aside><p>Last &lt;b&gt; &#8364; part</article>
<div id="comments"><p>A reader writes a very long comment here, longer than the whole article itself was.</p></div>
<form><label>Name</label></form><footer>&copy; us</footer></body></html>"""


def test_article_alone_remains():
    assert main_text(PAGE) == "Café & bar Bold text next line Ok. Last <b> € part"


def test_pages_without_an_article_use_clusters():
    links = "".join(f"<li><a href='/{i}'>go {i}</a></li>" for i in range(30))
    body = "".join(f"<p>{'a long paragraph of running text ' * 8}{i}</p>" for i in range(4))
    text = main_text(f"<body><ul>{links}</ul><div>{body}</div><ul>{links}</ul></body>")
    assert text.count("running text") == 32 and "go 1 " not in text


def test_short_article_wins_over_long_surroundings():
    assert main_text("<div>" + "words around it " * 50 + "</div><article>Yes.</article>") == "Yes."


def test_comments_marked_up_as_articles_go():
    comment = '<article class="comment">' + "A made-up reader writes a lot. " * 20 + "</article>"
    assert main_text(f"<article><h1>T</h1><p>Short.</p>{comment}</article>{comment}") == "T Short."


def test_short_paragraphs_of_an_unmarked_page_stay():
    first, last = "One long paragraph that goes on and on for a while.", "Another paragraph with many more words in it."
    assert main_text(f"<div><p>{first}</p><p>Yes.</p><p>{last}</p></div>") == f"{first} Yes. {last}"


@pytest.mark.parametrize(("long", "short", "n"), [(3_000, 80, 6), (5_000, 120, 20), (100_000, 9, 12)])
def test_one_very_long_paragraph_leaves_the_short_ones(long, short, n):
    texts = ["w" * long] + [f"{i:02d}" + "s" * (short - 2) for i in range(n)]
    menu = "<ul>" + "<li><a href='/'>go on</a></li>" * 300 + "</ul>"
    paragraphs = "".join(f"<p>{t}</p>" for t in texts)
    assert main_text(f"<body><div>{paragraphs}</div></body>") == " ".join(texts)
    got = main_text(f"<body>{menu}<div>{paragraphs}</div>{menu}</body>")
    assert " ".join(texts) in got and got.count("go on") < 5


@pytest.mark.parametrize("start", ["<body>", "<div>", ""])
def test_a_head_may_lack_its_end_tag(start):
    assert main_text(f"<html><head><title>T</title><meta charset='utf-8'>{start}All of the text.") == "All of the text."


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "layout sidebar-left", "with-comments", "ad-free"])
def test_marks_around_the_article_say_nothing(name):
    article = "<article><h1>T</h1><p>A whole article.</p></article>"
    assert main_text(f'<div class="{name}">{article}<div class="sidebar">Other</div></div><p>us</p>') == "T A whole article."


def test_marks_around_most_of_an_unmarked_page_say_nothing():
    page = "<p>A first paragraph of the text.</p><p>And a second one, as long as that.</p>"
    assert main_text(f'<div id="page" class="sidebar-left">{page}<div class="sidebar">Other</div></div>').endswith("as long as that.")
    assert "Other" not in main_text(f'<div class="sidebar-left">{page}<div class="sidebar">Other</div></div>')


@pytest.mark.parametrize("name", ["cookie-notice", "sidebar", "newsletter box", "widget"])
def test_surroundings_longer_than_the_text_go(name):
    box = f'<div class="{name}">' + "<p>A made-up notice that says a great deal.</p>" * 20 + "</div>"
    text = "<p>The text itself is short.</p><p>But it is all there.</p>"
    for page in (f"<body>{box}<div>{text}</div></body>", f"<article>{text}{box}</article>"):
        assert main_text(page) == "The text itself is short. But it is all there."


def test_an_image_inside_a_word_does_not_split_it():
    assert main_text("<article><p>wo<img src='x.png'>rd</p><img><p>next</p></article>") == "word next"


def test_header_marks_inside_an_article_hold_its_title():
    assert main_text('<article><div class="article-header"><h1>Title</h1></div><p>Text.</p></article>') == "Title Text."


def test_comments_longer_than_the_article_go():
    comments = '<section id="comments"><article>' + "A made-up reader writes a lot. " * 20 + "</article></section>"
    assert main_text(f"<article><p>Short.</p>{comments}</article>") == "Short."
    assert main_text(f"<article><p>Short.</p></article>{comments}") == "Short."


def test_odd_pages(spark):
    pages = [None, "", "plain words", "<p>open <b>tags", "<<>>&", "<!-- never closed", "<article>" + "<div>" * 3_000 + "deep", "<p>" + "w " * 300_000]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r[0] for r in df.select(extract_text(F.col("html"))).collect()]
    assert got[:4] == ["", "", "plain words", "open tags"] and got[6] == "deep" and len(got[7]) == 599_999
    assert all(isinstance(t, str) for t in got)
