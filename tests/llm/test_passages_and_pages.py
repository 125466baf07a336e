"""Removal of repeated passages and main-text extraction on made-up texts."""

import random

import pytest

from tickflow.llm import chunk_dedup, main_text


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def test_later_passages_go_whatever_stands_before_them(spark):
    draw = random.Random(4)
    shared = sentence(draw, 80)
    own = [sentence(draw, draw.randrange(20, 60)) for _ in range(12)]
    texts = [f"{a} {shared} {a[::-1]}" for a in own] + own[:0] + [sentence(draw, 100) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in chunk_dedup.remove_repeats(docs).collect()}
    assert [found[i].text for i in (0, *range(12, 17))] == [texts[i] for i in (0, *range(12, 17))]
    for i in range(1, 12):
        assert found[i].n_bytes - found[i].n_removed == len(found[i].text.encode())
        assert found[i].n_removed > 0.8 * len(shared)
        assert found[i].text.startswith(own[i][:-20]) and found[i].text.endswith(own[i][::-1][20:])


def test_only_repeated_text_goes_where_no_spaces_stand(spark):
    draw = random.Random(5)
    shared, *own = ("".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(n)) for n in (150, 200, 200, 200, 200))
    texts = [own[0] + shared + own[1], own[2] + shared + own[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in chunk_dedup.remove_repeats(docs).collect()}
    assert found[0].text == texts[0]
    assert found[1].text.startswith(own[2]) and found[1].text.endswith(own[3])
    assert found[1].n_removed > 0.6 * len(shared.encode())


def test_removed_bytes_stood_earlier_in_whole_passages(spark):
    """Texts of few different phrases, so that chunks repeat everywhere in new orders."""
    draw = random.Random(6)
    phrases = [sentence(draw, 6) for _ in range(12)]
    texts = [" ".join(draw.choice(phrases) for _ in range(draw.randrange(3, 30))) for _ in range(25)]
    texts[20] = texts[3] + texts[4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in chunk_dedup.remove_repeats(docs, 120).collect()}
    earlier = set()
    for i, text in enumerate(texts):
        data, real = text.encode(), set()
        for a in range(len(data) - 119):
            if data[a : a + 120] in earlier:
                real.update(range(a, a + 120))
            earlier.add(data[a : a + 120])
        removed = {x for s in found[i].spans for x in range(s.start, s.stop)}
        assert removed <= real
    assert found[20].n_removed > 0.9 * len(texts[20])


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=a>Menu one</a><li><a href=b>Menu two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<div class=wrap><div class=story><h1>A   title &amp; more</h1>
<p>The first paragraph of the story has <b>bold</b> words&nbsp;and is long enough to count as text.
<p>The second one, after an unclosed tag, has a <a href=c>link</a> and goes on for a while too.</p>
<script>var x = "<p>no</p>";</script><ul><li>First point of the list</li><li>Second point</li></ul></div>
<aside>Related</aside><div id="comments"><p>A reader says that this is a long comment about the story.</p></div></div>
<form><input name=q><button>Go</button></form><footer>Imprint</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text.main_text(PAGE).split("\n") == [
        "A title & more",
        "The first paragraph of the story has bold words and is long enough to count as text.",
        "The second one, after an unclosed tag, has a link and goes on for a while too.",
        "First point of the list",
        "Second point",
    ]
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<br>") == ""


STORY = ["A headline", *(f"Paragraph {i} of the story, which is long enough to count as text of an article, as all of them are." for i in range(4)), "Short one."]
LINKS = '<ul class=more><li><a href=1>Read this other one</a></li><li><a href=2>Read that other one</a></li></ul>'
BESIDE = '<div class="ad">Buy this now, it is cheap.</div><div class="sidebar"><p>About us: we write this site.</p></div>'
COMMENTS = '<div id="comments">' + "<article class=comment-body><p>A reader says that all of this is wrong and that they know better, at length.</p></article>" * 9 + "</div>"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="site-content has-sidebar"><article>{}</article>{}</div>',
        '<div class="site-content has-sidebar"><div class=post>{}</div>{}</div>',
        '<div class="elementor widget"><main>{}</main></div>{}',
        '<main>{}{}</main>',
        '<article>{}</article>{}',
        '<div class=page><div class=text>{}</div>{}</div>',
    ],
)
def test_names_and_marks_do_not_decide_alone(page):
    """Wrappers named like side parts keep their article; links, adverts and comments go from marked articles too."""
    story = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{x}</p>" for x in STORY[1:]) + LINKS
    assert main_text.main_text(f"<body><nav><a href=0>Home</a></nav>{page.format(story, BESIDE + COMMENTS)}</body>").split("\n") == STORY


def test_article_in_several_builder_blocks():
    blocks = "".join(f'<div class="builder-widget-text"><p>{x}</p></div>' for x in STORY[1:5])
    assert main_text.main_text(f'<body><div class=page>{blocks}</div><div class="widget">Follow us</div></body>').split("\n") == STORY[1:5]
