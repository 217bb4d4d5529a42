import html
import re
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyarrow import csv

from orderlake.llm import main_text
from orderlake.llm.learning import Split, predict_tree, fit_tree
from orderlake.llm.main_text import extract_text_blocks
from tests.llm.corpus import (
    collect_column,
    generate_text,
    table,
    with_conflicting_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ASIDE = generate_text(3, 40)
MENU = "".join(f'<li><a href="/{n}">Item {n}</a>' for n in range(5))
ARTICLE = f"<h1>The title</h1><p>{FIRST}<p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
EXPECTED = f"The title\n\n{FIRST}\n\nYes.\n\nMore\n\n{SECOND}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{ARTICLE}
        <section id="comments"><article><p>{ASIDE * 5}</p></article></section></article></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookieBanner">{ASIDE}</div><div class="wrap with-sidebar">
        <div class="post-body">{ARTICLE}<div class="ad-slot">{ASIDE}</div></div><div class=sidebar>{ASIDE}</div></div>""",
    "one big form": f"""<form><div id=content>{ARTICLE}</div><form><label>Your name <input></label></form>
        <div>© Us</div></form>""",
    "no marks": f"""<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<td><ul>{MENU}</ul></table><p>© 2020 Example Ltd""",
    "teasers only are marked": f"<div>{ARTICLE}</div><div><article><a href=x>Another story to read</a></article></div>",
    "title in a header": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1><p class=byline>By Us</p></header>"),
    "menu never closed": f"<nav><ul>{MENU}<article>{ARTICLE}</article><footer>{ASIDE}",
}


@pytest.fixture(scope="module")
def tree():
    return main_text.train_tree()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(tree, layout):
    assert main_text.predict_main_texts([LAYOUTS[layout]], tree) == [EXPECTED]


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "name", ["binary-search", "side-effects", "related-work", "code-comments"]
)
def test_classifies_section_with_boilerplate_like_id_by_words_and_links(
    tree, container, name
):
    prefix = (
        f'<{container}><h1>The title</h1><p>{FIRST}<p>Yes.</p><section id="{name}">'
    )
    teaser = f"<p><a href=x>{generate_text(4, 10)}</a> {generate_text(5, 10)}</p>"
    page = f"{prefix}<h2>More</h2><p>{SECOND}</p>{teaser * 2}</section><div class=user-comments><p>{ASIDE}</div>"
    assert main_text.predict_main_texts([page], tree) == [EXPECTED]


@pytest.mark.parametrize("attribute", ["class", "id"])
@pytest.mark.parametrize(
    "name",
    "ad-leaderboard newsletter-cta cookie-law-info comment-respond fb-comments sponsored-message".split(),
)
def test_removes_embedded_boilerplate_despite_extra_words_in_class_or_id(
    tree, attribute, name
):
    boilerplate = f'<div {attribute}="{name}"><h3>Look</h3><p>{ASIDE}</p></div>'
    assert main_text.predict_main_texts(
        [f"<article>{ARTICLE.replace('<h2>', f'{boilerplate}<h2>')}{boilerplate}"], tree
    ) == [EXPECTED]


@pytest.mark.parametrize("name", ["search", "navigation", "social", "copyright"])
def test_keeps_content_section_whose_id_is_a_boilerplate_keyword(tree, name):
    pages = [
        f"<article>{ARTICLE.replace('<h2>', f'<section id={name}><h2>')}</section><div id={name}>{ASIDE}</div>",
        f"<main>{ARTICLE.replace('<h2>More', f'<div id={name}><h2>{name.title()}')}</div><p class={name}>{ASIDE}",
    ]
    assert main_text.predict_main_texts(pages, tree) == [
        EXPECTED,
        EXPECTED.replace("More", name.title()),
    ]


@pytest.mark.parametrize("inner", ["<article>", "<div>"])
@pytest.mark.parametrize(
    "wrapper",
    ["<div class=content-sidebar-wrap>", "<form>", "<form><div class=sidebar-wrap>"],
)
def test_extracts_article_from_wrapper_without_h1(tree, wrapper, inner):
    page = f"<header><h1>Site</h1></header>{wrapper}{inner}{ARTICLE.replace('h1', 'h2')}<aside>{ASIDE}</aside>"
    assert main_text.predict_main_texts([page], tree) == [EXPECTED]


def test_classifies_blocks_without_class_or_id_by_word_count_and_neighbours(tree):
    link = "<p><a href=x>Another story to read</a></p>"
    page = f"<article>{ARTICLE}{link}<p>{ASIDE}</p>{link}<p>3 May</p>{link}</article>"
    assert main_text.predict_main_texts(
        [page, f"<article>{ARTICLE}<h2>More</h2>{link}"], tree
    ) == [
        f"{EXPECTED}\n\n{ASIDE}",
        EXPECTED,
    ]

    labelled = csv.read_csv(
        Path(main_text.__file__).with_name("labelled_blocks.csv")
    ).to_pydict()
    for exclude_pattern in ("words", "previous|next"):
        features = {
            name: v
            for name, v in main_text.block_features(labelled).items()
            if not re.search(exclude_pattern, name)
        }
        ablated_tree = fit_tree(features, np.array(labelled["content"], bool), 12, 2)
        assert main_text.predict_main_texts(
            [page], ablated_tree
        ) != main_text.predict_main_texts([page], tree)


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p> a&nbsp;&amp;\n\t&#233;&#x20AC; &lt;b&gt; &amp;lt; </p>",
            ["a & é€ <b> &lt;"],
        ),
        ("<P>un<B>bro</b>ken<br>line<br> <BR/>next", ["unbroken line", "next"]),
        (
            '<title>t</title><script>x="</p>"</script>a<!-- <p> -->b<style>p{}</STYLE >c',
            ["abc"],
        ),
        ("<p title=\"a > b\">1 < 2 and 3 > 2<img alt='>'>", ["1 < 2 and 3 > 2"]),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<svg><text>x</text></svg><p style='display: none'>x</p>",
            ["ab"],
        ),
        ("</div></p>kept<script>never closed", ["kept"]),
        ("kept<a href='never closed", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_blocks_contain_only_visible_text(markup, texts):
    assert [block.text for block in extract_text_blocks(markup)] == texts


def test_neighbour_features_do_not_cross_page_boundaries():
    blocks = extract_text_blocks("<p>a <a href=x>b c</a> d<p>e<p><a href=x>f</a>")
    features = main_text.block_features(
        dict(zip(blocks[0]._fields, zip(*blocks)), page=[0, 0, 1])
    )
    assert features["link_density"].tolist() == [0.5, 0, 1]
    assert features["previous_link_density"].tolist() == [0, 0.5, 0] and features[
        "next_words"
    ].tolist() == [1, 0, 0]


def test_tree_learns_two_feature_rule():
    a, b = np.array(list(product(range(10), repeat=2))).T
    assert fit_tree({"a": a, "b": b}, (a > 6) & (b <= 4), 5, 2) == Split(
        "a", 6.5, False, Split("b", 4.5, True, False)
    )


def test_leave_one_page_out_accuracy_and_max_blocks_limit(spark):
    labelled = csv.read_csv(Path(main_text.__file__).with_name("labelled_blocks.csv"))
    blocks_df = spark.createDataFrame(
        labelled.append_column("position", [list(range(len(labelled)))])
    )
    pages = np.array(labelled["page"])
    labels = np.array(labelled["content"], bool)
    num_correct = 0
    for page in set(pages):
        fold_tree = main_text.train_tree(blocks_df.filter(blocks_df.page != page))
        predictions = predict_tree(
            fold_tree, main_text.block_features(labelled.to_pydict())
        )
        num_correct += (predictions == labels)[pages == page].sum()
    assert num_correct >= 0.9 * len(labelled)
    with pytest.raises(ValueError, match="at most 10"):
        main_text.train_tree(blocks_df, max_blocks=10)


def test_handles_edge_case_pages(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 3000}"
    nested_page = "<div>" * 20_000 + FIRST + "</span>" * 20_000
    pages = [
        None,
        "",
        f"<nav>{MENU}",
        "plain words",
        "plain words",
        long_page,
        nested_page,
        "<a " * 50_000,
    ]
    pages_df = with_conflicting_columns(
        table(spark, enumerate(pages), "doc_id int, html string"), "text"
    )
    expected = [
        "",
        "",
        "",
        "plain words",
        "plain words",
        "\n\n".join([FIRST] * 3000),
        FIRST,
        "",
    ]
    assert collect_column(main_text.extract_main_text(pages_df), "text") == expected
    assert main_text.extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_exact_article_text_from_sample(spark, sample):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = spark.read.parquet(f"{sample}/pages.parquet").collect()
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert sorted(map(tuple, main_text.page_texts(spark, sample).collect())) == sorted(
        expected
    )
