"""Tests for main text extraction on synthetic sites that wrap known articles in varied layouts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_tuples
from tests.llm.builders import PAGE_SCHEMA, random_prose, table, with_clashing_columns
from tickloom.llm.article import extract_article_text
from tickloom.llm.dom import parse_html
from tickloom.llm.style_tree import extract_main_text, site_style_tree

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad">{advert}</div>
        <section><h2>Replies</h2><article><p>{comment}</article></section></article></main>
        <aside><p>{teaser}</aside><form><label>Mail <input></label></form>
        <footer>{legal}</footer>""",
    "named": """<div id="cookie-notice">{legal}</div><div class="page has-sidebar">
        <div class="menu">{menu}</div><div class="post"><div class="post-header"><h1>{title}</h1>
        </div><div class="post-body">{body}</div><div class="comments"><p>{comment}</p></div></div>
        <div class="sidebar"><p>{teaser}</p></div></div>""",
    "opaque": """<div class="a"><h1>Site</h1>{menu}</div><div class="b"><div class="c">
        <h1>{title}</h1><div class="q"><p>{legal}</p></div>{body}</div>
        <div class="d"><div class="e"><div>Reader</div><p>{comment}</p></div>
        <div class="e"><div>Guest</div><p>{teaser}</p></div></div></div>
        <div class="f"><p>{legal}</p><p>{legal}</p></div>""",
    "bare": """<div><div>{menu}</div><div>{advert}</div><div><h1>{title}</h1></div><div>{body}</div>
        <div><div><p>{advert}</p></div></div><div><p>{legal}<p>{legal}</div></div>""",
    "table": """<table><tr><td>{legal}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}
        <tr><td><p>{legal}</table>""",
}


def make_article_page(
    rng: random.Random, layout: str, legal_text: str
) -> tuple[str, str]:
    """Generate a random article page and return its HTML and expected main text."""

    def random_line(n_words: int) -> str:
        return " ".join(random_prose(rng, n_words).split())

    title = random_line(6)
    first_para = random_line(rng.randint(20, 200))
    second_para = random_line(50)
    list_item = random_line(5)
    body = f"""<p>{first_para}\n &amp; <a href="/more">m<b>or</b>e</a>&#33;</p><h2>Details</h2>
        <p>{second_para}<ul><li>{list_item}<li>1 &lt; 2</ul><table><tr><td>Year<td>2024</table>"""
    menu = "".join(f'<li><a href="/{n}">{random_line(3)}</a></li>' for n in range(30))
    boilerplate = {
        "advert": random_line(8),
        "comment": random_line(60),
        "teaser": random_line(40),
        "legal": legal_text,
    }
    html = LAYOUTS[layout].format(
        title=title, body=body, menu=f"<ul>{menu}</ul>", **boilerplate
    )
    head = f"<head><title>{title}</title><style>p{{}}</style><script>a='</p>'</script></head>"
    blocks = [
        title,
        f"{first_para} & more!",
        "Details",
        second_para,
        list_item,
        "1 < 2",
        "Year",
        "2024",
    ]
    return f"<!DOCTYPE html><html>{head}<body><!-- <p>no --> {html}", "\n".join(blocks)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_extracts_exact_article_text_from_every_layout(spark, rng, max_broadcast_nodes):
    rows, expected = [], []
    for layout in LAYOUTS:
        legal_text = random_prose(rng, 400)
        for _ in range(12):
            html, text = make_article_page(rng, layout, legal_text)
            rows.append((len(rows), f"https://{layout}.example/{len(rows)}", html))
            expected.append((*rows[-1][:2], text))
    pages = table(spark, PAGE_SCHEMA, rows).repartition(3)
    assert (
        collect_sorted_tuples(
            extract_main_text(pages, max_broadcast_nodes=max_broadcast_nodes)
        )
        == expected
    )


@pytest.mark.parametrize(
    "body",
    [
        "<div class=body><p>{}</p><p>{}</p></div>",
        "<div class=body><p>{}</p></div><div class=body><p>{}</p></div>",
        "<div class=body><div class=inner><p>{}</p><h2>{}</h2></div></div>",
        "<article><p>{}</p><p>{}</p></article>",
        "<div class=body>{}<br>{}</div>",
        "<p>{}</p><p>{}</p>",
    ],
)
def test_keeps_body_after_intro_and_drops_trailing_boilerplate(body):
    blocks = [
        "Title",
        "By someone",
        "What it is about",
        " ".join(["story"] * 80),
        "The end",
    ]
    intro = "<div class=intro><h1>{}</h1><p>{}</p><p>{}</p></div>"
    comment = f"<div class=e><div>Reader</div><p>{'remark ' * 20}</p></div>"
    boilerplate = f"<div class=d>{comment * 3}</div><div class=f><p>Read next</p></div>"
    assert extract_article_text(
        parse_html((intro + body).format(*blocks) + boilerplate)
    ) == "\n".join(blocks)


def test_importance_reflects_content_variation_per_host(spark, rng):
    def make_html(note: str) -> str:
        return f"<div><h1>{rng.random()}</h1><p>{random_prose(rng, 50)}</p><div class=x>{note}</div></div>"

    rows = [(n, "http://same.example", make_html("Fixed note")) for n in range(20)]
    rows += [
        (20 + n, "http://varied.example", make_html(f"Note {n}")) for n in range(20)
    ]
    pages = table(spark, PAGE_SCHEMA, rows)
    texts = [text for _, _, text in collect_sorted_tuples(extract_main_text(pages))]
    assert ["ote" in text.splitlines()[-1] for text in texts] == [False] * 20 + [
        True
    ] * 20
    lowest, *others = [
        importance
        for (importance,) in collect_sorted_tuples(site_style_tree(pages), "importance")
    ]
    assert lowest < 0.05 and min(others) > 0.8


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_handles_edge_case_pages(spark, max_broadcast_nodes):
    duplicate_html = "<nav>Menu</nav><article><p>Twice</p></article>"
    cases = [
        ((None, None, "<p>No id</p>"), "No id"),
        ((1, None, None), ""),
        ((2, "nowhere", ""), ""),
        ((3, "http://a.example", "no markup, 1 < 2"), "no markup, 1 < 2"),
        ((4, "http://b.example", duplicate_html), "Twice"),
        ((4, "http://b.example", duplicate_html), "Twice"),
        ((5, "http://c.example", "<div>" * 5000 + "deep"), "deep"),
        ((6, "http://d.example", "<p>long" * 30_000), "\n".join(["long"] * 30_000)),
        ((7, "http://e.example", "<p>cut<script>never closed"), "cut"),
        (
            (8, "http://f.example", "<p hidden>x</p><p title='>'>a<br>b<a href=x"),
            "a\nb",
        ),
    ]
    pages = with_clashing_columns(table(spark, PAGE_SCHEMA, [row for row, _ in cases]))
    actual_df = extract_main_text(pages, max_broadcast_nodes=max_broadcast_nodes)
    assert collect_sorted_tuples(actual_df) == [(*row[:2], text) for row, text in cases]


@pytest.mark.parametrize(
    ("name", "furniture"),
    [
        ("mainNav", True),
        ("ad2", True),
        ("top_menu", True),
        ("x3ad7", False),
        ("hasSidebar", False),
    ],
)
def test_boilerplate_detection_matches_only_whole_words_in_class_names(name, furniture):
    assert (
        parse_html(f'<div class="{name}">text</div>').inner()[0].furniture == furniture
    )


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).isEmpty()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <td> <h1> </h1> <b> <br> w".split())
    )
)
def test_parser_preserves_all_words_in_malformed_html(fragments):
    tree = parse_html(" ".join(fragments))
    assert sum(block.text.count("w") for block in tree.blocks()) == fragments.count("w")
    assert bool(extract_article_text(tree)) == ("w" in fragments)
