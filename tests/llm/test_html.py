import random

import pytest

from changeflow.llm import html

LABELLED = (
    '<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/x">One</a></li><li><a>Two</a></li></ul></nav>'
    "<div class='ad'>Buy now and save</div><article><h1>Blue whales</h1><p>They sing &amp; dive all night long.</p><p><b>Nobody</b> knows<br>why "
    "they do it.</article><footer>&copy; all rights reserved by us</footer></body></html>"
)
TEXT = "Blue whales\nThey sing & dive all night long.\nNobody knows why they do it."


@pytest.fixture(scope="module")
def weights(spark):
    pages = spark.createDataFrame([(i, LABELLED) for i in range(30)] + [(99, None)], "page_id bigint, html string")
    return html.learn_weights(pages)


def test_labelled_page(weights):
    assert html.main_text(LABELLED, weights) == TEXT


def test_page_without_article_element(weights):
    page = (
        '<body><header><a>Home</a> The Daily Whale</header><div id="sidebar"><p>Most read: ten tips for sailors.</p></div>'
        '<div class="content"><h1>Blue whales</h1><p>They sing &#38; dive\n all   night long.</p><script>var t="</p>";</script>'
        '<form><p>Sign up</p></form><!-- <p>old</p> --><p>Nobody knows why they do it.</p></div>'
        '<section class="comments"><p>First! I love whales, they are really great animals.</p></section><footer>Imprint</footer>'
    )
    assert html.main_text(page, weights) == TEXT


BODY = "<h1>Blue whales</h1><p>They sing &amp; dive all night long.</p><p>Nobody knows why they do it.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<form action='x'><label>Your name</label><input><select><option>One</select>{BODY}<button>Send</button></form>",
        f"<form><div class='sidebar'><p>Most read</p></div><article>{BODY}</article></form>",
        f"<div class='sidebar-right'>{BODY}</div><div class='menu'><a>Home</a></div>",
        f"<main><div class='content-with-sidebar'><article>{BODY}</article></div></main>",
        f"<div>The Daily Whale</div><div class='promo-page'><article>{BODY}</article></div>",
    ],
)
def test_text_inside_a_form_or_a_named_wrapper(weights, page):
    assert html.main_text(page, weights).removeprefix("The Daily Whale\n") == TEXT


@pytest.mark.parametrize("name", ["post hentry category-advertising", "tag-cookies", "post tag-comments", "recipe-cookies", "hentry comments"])
def test_names_of_subjects_are_no_furniture(weights, name):
    page = f"<div>The Daily Whale</div><div class='{name}'>{BODY}</div><div class='comments-area'><p>First of all the fans here!</p></div>"
    assert html.main_text(page, weights).removeprefix("The Daily Whale\n") == TEXT


def test_scan_finds_the_best_of_all_stretches():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.randint(-6, 5) for _ in range(rng.randint(0, 14))]
        first, last = html.best_stretch(scores)
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[first:last]) == max(every, default=0)


def test_long_comments_stay_out(weights):
    comments = "".join(f"<article><p>Whale fan {i} says that they are really great animals.</p></article>" for i in range(40))
    assert html.main_text(f"<div>{BODY}</div><div class='comments-area'>{comments}</div>", weights) == TEXT
    assert html.main_text(f"<form><article>{BODY}</article><div class='comments-area'>{comments}</div></form>", weights) == TEXT


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<!--", "<script>x", "</p></p>", "<nav>menu</nav>"])
def test_odd_pages_without_text(weights, page):
    assert html.main_text(page, weights).strip("<") == ""


def test_cut_and_nested_pages(weights):
    assert html.main_text("<article><p>one two three four five &am", weights) == "one two three four five &am"
    assert html.main_text("<b>" * 30000 + "deep words here" + "</i>" * 30000, weights) == "deep words here"
    assert html.main_text("plain words only", weights) == "plain words only"


def test_tables(spark):
    pages = spark.createDataFrame([(1, None, "m"), (1, LABELLED, "m")], "page_id bigint, html string, main_text string")
    weights = html.learn_weights(pages.limit(0))  # nothing labelled: all words and tags count alike
    got = [r["main_text"] for r in html.with_main_text(pages, weights).collect()]
    assert got[0] == "" and "Blue whales" in got[1]
    assert html.with_main_text(pages.limit(0), weights).count() == 0
