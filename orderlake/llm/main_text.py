"""Extract the main text from web pages.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010).
Each page is parsed into a flat list of text blocks. A decision tree classifies each block as content or
boilerplate from the word count and link density of the block and its two neighbours, its zone in the markup,
and a boilerplate score derived from class and id names. A single tree is trained on all of these features.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import compress, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm.arrays import sizes_to_offsets, run_start_mask
from orderlake.llm.learning import Split, predict_tree, fit_tree
from orderlake.llm.rows import add_computed_columns, sanitise_text


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page."""
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages_df).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def block_features(blocks: Mapping[str, Sequence]) -> dict[str, np.ndarray]:
    """Compute features for blocks given in page order. Neighbour features are zero at page boundaries."""
    word_counts = np.asarray(blocks["words"], float)
    zones = np.asarray(blocks["zone"], str)
    base_features = {
        "words": word_counts,
        "link_density": np.asarray(blocks["linked_words"]) / np.maximum(word_counts, 1),
    }
    is_first = run_start_mask(np.asarray(blocks["page"]))
    heading_levels = np.asarray(blocks["heading"])
    return (
        {zone: zones == zone for zone in ZONES if zone not in ("article", "main")}
        | {"furniture_name": np.asarray(blocks["furniture_name"], float)}
        | base_features
        | {
            f"previous_{name}": np.where(is_first, 0, np.roll(values, 1))
            for name, values in base_features.items()
        }
        | {
            f"next_{name}": np.where(np.roll(is_first, -1), 0, np.roll(values, -1))
            for name, values in base_features.items()
        }
        | {"title": heading_levels == 1, "heading": heading_levels > 0}
    )


def train_tree(
    labelled_df: DataFrame | None = None,
    max_depth: int = 12,
    min_leaf: int = 2,
    max_blocks: int = 100_000,
) -> Split | bool:
    """Learn from labelled blocks, by default the hand-labelled page layouts in ``labelled_blocks.csv``.

    A table of one's own has that file's columns and a ``position`` within the ``page``; the blocks come
    from ``text_blocks``. Rows with nulls are ignored, and over ``max_blocks`` is an error.
    """
    columns = [
        "page",
        "zone",
        "heading",
        "words",
        "linked_words",
        "furniture_name",
        "content",
    ]
    if labelled_df is None:
        table = csv.read_csv(Path(__file__).with_name("labelled_blocks.csv"))
    else:
        sorted_df = labelled_df.dropna(subset=columns).orderBy("page", "position")
        table = sorted_df.select(columns).limit(max_blocks + 1).toArrow()
    if len(table) > max_blocks:
        raise ValueError(f"a tree is trained on at most {max_blocks} blocks")
    blocks = table.to_pydict()
    return fit_tree(
        block_features(blocks), np.array(blocks["content"], bool), max_depth, min_leaf
    )


def predict_main_texts(pages: Sequence[str], tree: Split | bool) -> list[str]:
    """Return each page's blocks that the tree classifies as content, in order and separated by blank lines."""
    blocks_by_page = [extract_text_blocks(html) for html in pages]
    sizes = [len(blocks) for blocks in blocks_by_page]
    blocks = {
        name: [getattr(block, name) for blocks in blocks_by_page for block in blocks]
        for name in Block._fields
    }
    is_content = predict_tree(
        tree, block_features(blocks | {"page": np.repeat(np.arange(len(pages)), sizes)})
    )
    return [
        "\n\n".join(compress(blocks["text"][start:end], is_content[start:end]))
        for start, end in pairwise(sizes_to_offsets(sizes))
    ]


def extract_main_text(
    pages_df: DataFrame, tree: Split | bool | None = None, html_column: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the article text of each full page, excluding boilerplate.

    The text is empty for pages that are null, empty or have no content. Malformed HTML is parsed on a best-effort
    basis. There is no shuffle: each input row, including duplicates, produces one output row, and empty input
    returns an empty DataFrame.
    """
    tree = train_tree() if tree is None else tree
    return add_computed_columns(
        pages_df,
        sanitise_text(html_column),
        {"text": "string"},
        lambda html: [predict_main_texts(html.to_pylist(), tree)],
    )


# Lenient HTML parsing: split a possibly malformed page into a flat list of text blocks.

# A block's location: in the article, in a region marked only as main content, on a page that marks
# neither, outside the marked region, or in an element whose tag or role identifies it as boilerplate.
ZONES = ("article", "main", "unmarked", "outside", "furniture")

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Attributes that describe an element's purpose, followed by the keywords to look for in them.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Adverts, notices and reader comments are embedded in articles and look like prose.
_WIDGET_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising comment comments consent cookie cookies disqus gdpr modal "
    "newsletter notice popup promo replies reply signup sponsor sponsored subscribe".split()
)
_BOILERPLATE_NAMES = _WIDGET_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs byline complementary contentinfo copyright dialog foot footer header masthead "
    "menu nav navbar navigation pager pagination recommended related search share sharing side sidebar social tags "
    "toolbar widget".split()
)
# Generic words for a container's layout, position or owner, which are ignored when scoring its name.
_LAYOUT_NAMES = frozenset(
    "area article author bar block body bottom box button buttons col column container content entry form global "
    "inline inner is item items js left link links list main outer page panel post posts primary reader right row "
    "secondary section site slot story text thread title top unit user wrap wrapper".split()
)
_ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
_MAIN_NAMES = frozenset("content main".split())

# If a page has fewer non-boilerplate words than this, its article is assumed to be inside a boilerplate element.
_SHORT_TEXT_WORDS = 20

# Matches a comment, a non-rendered raw text element, a declaration or a tag.
# Unclosed constructs match to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
           | [!?][^>]*+>?
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    text: str
    words: int
    linked_words: int
    heading: int
    zone: str
    furniture_name: float


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    mark: int
    heading: int
    unseen: bool
    furniture: bool
    holds_title: bool
    holds_story: bool = False
    words: int = 0
    free_words: int = 0
    furniture_name: float = 0.0
    insert: bool = False
    anchor: frozenset[str] = frozenset()
    first_block: int = 0


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(name)))


def _boilerplate_ratio(name: str) -> float:
    """How much of a class or id speaks of furniture: all of ``comment-list``, but half of ``binary-search``."""
    tokens = _tokenize_name(name) - _LAYOUT_NAMES
    return len(tokens & _BOILERPLATE_NAMES) / max(len(tokens), 1)


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space and two in a row end the block. Runs in time linear in the page length.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(html[position:])
    return parser.blocks()


class _PageParser:
    def __init__(self) -> None:
        self._elements = [_Element("", None, 0, 0, False, False, False)]
        self._stack = self._elements[:]
        self._open = Counter()
        self._found: list[tuple[str, int, int, _Element]] = []
        self._pieces: list[str] = []
        self._linked_words = 0
        self._in_link = False
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].unseen:
            text = unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            self._after_break &= text.isspace()
            self._linked_words += len(text.split()) if self._in_link else 0

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag == "a":
            self._in_link = "href" in attributes
        elif tag == "br" and not self._after_break:
            self.add_text(" ")
            self._after_break = True
        elif tag == "br" or not (
            tag in _INLINE_TAGS or is_hidden or self._stack[-1].unseen
        ):
            self._end_block()
            self.close(
                tag
                if tag in ("li", "td", "dd", "dt") and self._stack[-1].tag == tag
                else "p"
            )
        if (
            tag in _VOID_TAGS
            or (tag in _INLINE_TAGS and not (is_hidden or self._open[tag]))
            or raw_attributes.endswith("/")
        ):
            return
        labels = (
            ""
            if tag in ("html", "body")
            else " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
        )
        name_tokens = {tag, *_tokenize_name(labels)}
        parent = self._stack[-1]
        roles = {tag, *attributes.get("role", "").lower().split()} & name_tokens
        element = _Element(
            tag,
            parent,
            mark=max(
                parent.mark,
                (
                    2
                    if name_tokens & _ARTICLE_NAMES
                    else 1 if name_tokens & _MAIN_NAMES else 0
                ),
            ),
            heading=int(tag[1]) if tag in ("h1", "h2", "h3", "h4", "h5", "h6") else 0,
            unseen=is_hidden or parent.unseen,
            furniture=tag in _BOILERPLATE_TAGS or bool(roles & _BOILERPLATE_NAMES),
            holds_title=tag in ("h1", "main"),
            holds_story=tag in ("article", "h2", "h3"),
            first_block=len(self._found),
        )
        # Unlike the page header, an article header contains the title, so it is not boilerplate.
        if name_tokens & _BOILERPLATE_NAMES == {"header"} and element.mark == 2:
            element.furniture = False
        elif name_tokens & _BOILERPLATE_NAMES:
            element.furniture_name = max(
                map(_boilerplate_ratio, labels.split()), default=0.0
            )
            element.insert = bool(name_tokens & _WIDGET_NAMES)
            if not _tokenize_name(attributes.get("class", "")) & _BOILERPLATE_NAMES:
                element.anchor = _tokenize_name(attributes.get("id", ""))
        self._elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not (tag in _INLINE_TAGS or self._stack[-1].unseen):
            self._end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            linked_count = min(self._linked_words, len(words))
            self._found.append(
                (" ".join(words), len(words), linked_count, self._stack[-1])
            )
            self._stack[-1].words += len(words) - linked_count
            self._in_link = False
        self._pieces, self._linked_words, self._after_break = [], 0, False

    def _name_strength(self, element: _Element) -> float:
        """Score how strongly an element's name indicates boilerplate.

        The id of a content section only describes its topic, so its score is capped.
        """
        text, _, _, first_element = self._found[element.first_block]
        has_heading = bool(first_element.heading)
        is_section = element.anchor and (
            element.tag == "section"
            or (has_heading and element.anchor <= _tokenize_name(text))
        )
        if element.insert and not (
            is_section and has_heading and element.furniture_name < 1
        ):
            return 1.0
        return (
            min(element.furniture_name, 0.5) if is_section else element.furniture_name
        )

    def _mark_furniture(self) -> None:
        """Propagate boilerplate flags and scores to descendants, except from containers that only wrap the article."""
        root, *elements = self._elements
        for element in self._elements:
            element.free_words = element.words
            if element.furniture_name and element.first_block < len(self._found):
                element.furniture_name = self._name_strength(element)
        for element in reversed(elements):
            parent = element.parent
            parent.words += element.words
            parent.free_words += (
                0
                if element.furniture or element.furniture_name == 1
                else element.free_words
            )
            parent.holds_title |= element.holds_title
            parent.holds_story |= element.holds_story
        for element in elements:
            # A wrapper, such as a page-wide form or a "with-sidebar" container, has most of the text
            # and either the title or the only article.
            may_be_wrapper = not element.insert and (
                element.tag == "form" or not element.furniture
            )
            has_sole_article = (
                may_be_wrapper
                and element.holds_story
                and root.free_words < _SHORT_TEXT_WORDS
            )
            if (
                element.holds_title or has_sole_article
            ) and 2 * element.words > root.words:
                root.free_words += (
                    element.free_words
                    if element.furniture or element.furniture_name == 1
                    else 0
                )
                element.furniture, element.furniture_name = False, 0.0
            element.furniture |= element.parent.furniture
            element.furniture_name = max(
                element.parent.furniture_name, element.furniture_name
            )

    def blocks(self) -> list[Block]:
        self._end_block()
        self._mark_furniture()

        # Trust article and main markup only if it covers a significant share of the text, which rules out teasers.
        words_by_level = [0, 0, 0]
        for _, word_count, linked_count, element in self._found:
            words_by_level[element.mark] += (
                0
                if element.furniture or element.furniture_name == 1
                else word_count - linked_count
            )
        trusted_level = next(
            (
                level
                for level in (2, 1)
                if 5 * sum(words_by_level[level:]) > sum(words_by_level)
            ),
            0,
        )
        zone_by_level = [
            (
                "outside"
                if level < trusted_level
                else ("unmarked", "main", "article")[trusted_level]
            )
            for level in range(3)
        ]
        return [
            Block(
                *block,
                element.heading,
                "furniture" if element.furniture else zone_by_level[element.mark],
                element.furniture_name,
            )
            for *block, element in self._found
        ]
