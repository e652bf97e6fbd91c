"""Page, URL and vector operators on small rows made up for the tests."""

import datetime as dt
import time
from itertools import product
from math import exp

import numpy as np
import pytest

from emporium.llm.main_text import Page, trained_model
from emporium.llm.nearest_vectors import Index, nearest
from emporium.llm.url_filters import judge_captures


def test_main_text_leaves_out_everything_around_the_article():
    model = trained_model()
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Go</a></li></ul></nav>
    <div class="ad">Buy &amp; save</div><article><h1>One&nbsp;&lt;two&gt;</h1><p><b>First
    line.<br><p>So.</p></article><section class="comments"><p>Nice article, thanks a lot!</p></section><footer>&copy; me</footer>"""
    assert model.extract(page) == "One <two>\n\nFirst line.\n\nSo."
    assert model.extract(None) == model.extract("") == ""


def test_hidden_elements_without_end_tag_end_with_their_parent():
    texts = lambda html: [t for t in Page(html).texts if t]
    article = "<article><p>The article.</p></article>"
    for menu in ('<svg class="a"/>', '<div><svg><path d="M0"/></div>', "<svg><path>", "<div><button>Menu</div>", "<div><select><option>One<option>Two</div>",
                 "<div><button><div>Menu</div></div>", "<div><button>A<button>B</button></div>", "<svg><title>T</title><svg></svg>x</svg>",
                 "<svg><foreignObject><div>x</div></foreignObject></svg>", "<select><option>One</select>", "<svg><style/><path/></svg>"):
        assert texts(menu + article) == ["The article."], menu
    assert texts("<p>Press <button><b>OK</b></button> or <svg><text>x</text></svg>leave.</p>") == ["Press or leave."]
    assert texts("<p>One</p><script>var a = 1;" + article) == ["One"]


ARTICLE = ("<h1>Owls at night</h1><p>Owls hunt in the dark, and they hear a mouse under the snow from the far side of a field.</p><p>They are quiet.</p>"
           "<ul><li>barn owl</li><li>tawny owl, the one that calls</li></ul>"
           "<p>Whoever wants to see one should sit still near the edge of a wood for an hour after sunset.</p>")
NAV = '<nav><a href="/">Front page</a> <a href="/w">World</a></nav>'
FOOTER = "<footer>&copy; Owl Press</footer>"
COMMENTS = '<div class="comments"><h3>Two comments</h3><p>Lovely birds, I hear one every night from my bed.</p><p>Me too!</p></div>'
#: One article on pages of many kinds, none of them among the pages that the model learns from.
LAYOUTS = [
    f"<body>{ARTICLE}</body>", f"<body>{NAV}{ARTICLE}{FOOTER}</body>", ARTICLE, f'<body>{NAV}<div class="story"><div>{ARTICLE}</div></div>{FOOTER}</body>',
    f'<body>{NAV}<div role="main">{ARTICLE}</div>{FOOTER}</body>', f'<body>{NAV}<article>{ARTICLE}{COMMENTS}</article>{FOOTER}</body>',
    f'<body>{NAV}<article>{ARTICLE}<div class="newsletter"><p>Sign up for our weekly letter.</p></div></article>{FOOTER}</body>',
    f'<body><div id="wrapper"><div id="top-menu"><a href="/">Home</a></div><div class="text">{ARTICLE}</div><div id="footer">Owl Press</div></div></body>',
    f'<body><table><tr><td><a href="/">Home</a><br><a href="/b">Birds</a></td><td>{ARTICLE}</td></tr></table></body>',
    f'<body><header><a href="/">Owl Press</a></header><main><article>{ARTICLE}</article><aside><h4>More</h4><a href="/j">Jays</a></aside></main>{FOOTER}</body>',
    f'<body>{NAV}<section><div><div>{ARTICLE}</div></div></section>{FOOTER}</body>',
    f'<body><div class="cookie-banner">We use cookies.</div>{NAV}<div class="entry-content">{ARTICLE}</div>{COMMENTS}{FOOTER}</body>',
    f'<body>{NAV}<main>{ARTICLE}<section id="comments"><ol><li><p>What a fine text about owls this is, thank you very much.</p></li></ol></section></main>{FOOTER}</body>',
    f'<body><ul class="menu"><li><a href="/">Home</a></li></ul><div class="blog-post">{ARTICLE}<div class="share-buttons"><a href="#">Share</a></div></div>{FOOTER}</body>',
    f'<body>{NAV}<div class="container"><div class="row"><div class="col">{ARTICLE}</div><div class="col sidebar"><p>Our shop sells owl boxes.</p></div></div></div>{FOOTER}</body>',
    f'<body><center>{ARTICLE}</center><hr><a href="/">Back</a></body>', f'<html><body><div>{ARTICLE}</div></body></html>',
    f'<body>{NAV}<div class="ad">Owl boxes for ten euros.</div><article><div class="ad">More owl boxes.</div>{ARTICLE}</article>{FOOTER}</body>',
    f'<body>{NAV}<article><header>{ARTICLE[:22]}</header>{ARTICLE[22:]}<footer><a href="/t">Tags</a></footer></article></body>',
    f'<body>{NAV}<div id="article-body">{ARTICLE}</div><div class="related-stories"><h3>Also read</h3><ul><li><a href="/1">Bats</a></li><li><a href="/2">Moths</a></li></ul></div>{FOOTER}</body>',
    f'<body>{NAV}{ARTICLE}{COMMENTS}{FOOTER}</body>', f'<body><form action="/s"><input> Search the site</form><div class="main">{ARTICLE}</div><div class="promo">Join us for five euros.</div></body>',
]


@pytest.mark.parametrize("html", LAYOUTS)
def test_article_is_found_in_many_layouts(html):
    expected = [text for text in Page(ARTICLE).texts if text]
    assert len(expected) == 6
    assert trained_model().extract(html).split("\n\n") == expected


def test_probabilities_equal_those_summed_over_all_labellings():
    model, page = trained_model(), Page('<div class="ad"><p>Buy!</p></div><article><h1>Owls</h1><p>They hunt at night.</p></article>')
    count, weight = len(page.parents), lambda names: sum(model.weights.get(name, 0.0) for name in names)
    total, article = 0.0, np.zeros(count)
    for states in product((0, 1), repeat=count):
        score = sum(weight(page.features[i]) * states[i] for i in range(count))
        score += sum(weight(model.bonds(page, i)) for i in range(1, count) if states[i] == states[page.parents[i]])
        total, article = total + exp(score), article + exp(score) * np.array(states)
    assert np.allclose([1 / (1 + exp(-odds)) for odds in model.messages(page)[0]], article / total)


@pytest.mark.parametrize("html", ["<a" * 200_000, '<a ">" ' * 100_000, "<div>" * 20_000 + "</p>" * 20_000, "<!" * 200_000, "<p>x" + "</script " * 100_000])
def test_broken_pages_take_linear_time(html):
    began = time.monotonic()
    Page(html)
    assert time.monotonic() - began < 5


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = spark.createDataFrame(
        [("bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("bad.example", "spam", day(20), True),
         ("ok.example/x", "adult", day(1), True), (None, "spam", day(1), True)], "entry string, category string, changed_on date, listed boolean")
    urls = [("http://www.BAD.example/p?q", day(4)), ("http://www.bad.example/p", day(5)), ("https://u@bad.example:80/", day(10)), ("//bad.example", day(25)),
            ("http://ok.example/x/?a", day(3)), ("http://ok.example/y", day(3)), ("http://notbad.example", day(6)), (None, day(6)), ("junk", None)]
    captures = spark.createDataFrame([(i, u, d, "old") for i, (u, d) in enumerate([*urls, urls[1]])], "id int, url string, fetched_on date, blocked string")
    got = {r.id: list(r.categories) for r in judge_captures(captures, changes).collect()}
    assert got == {0: [], 1: ["spam"], 2: [], 3: ["spam"], 4: ["adult"], 5: [], 6: [], 7: [], 8: [], 9: ["spam"]}


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, [0.0] * 24), (4040, [float("nan")] * 24), (None, vectors[0].tolist()), (4060, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest(table, table.vec_id % 20 == 0, k=10).toPandas().sort_values(["query_id", "rank"])
    assert got.groupby("query_id").size().to_dict() == {i: 10 for i in range(0, 3000, 20)}
    found = 0
    for query, rows in got.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        found += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(rows["vec_id"]))
        assert np.allclose(rows["score"], scores[rows["vec_id"]])
    assert found >= 0.9 * 10 * 150
    assert nearest(table.limit(0), table.vec_id % 20 == 0).count() == 0


def test_clustered_vectors_need_few_lists_and_others_many():
    rng, ids = np.random.default_rng(2), np.arange(4000)
    middles, noise = rng.normal(size=(100, 32)), rng.normal(size=(4000, 32))
    read = {}
    for name, vectors in (("clusters", middles[ids % 100] + 0.2 * noise), ("noise", noise)):
        longest = np.linalg.norm(vectors, axis=1).max() * 1.000001
        read[name] = Index(ids, vectors.astype(np.float32), longest, lists=50, neighbours=2, recall=0.95).probes
    assert read["clusters"] <= 5 and 15 <= read["noise"] <= 50
