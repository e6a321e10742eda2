"""Weak supervision for the block labeller: training labels without manual annotation.

Labels are derived from pages whose markup identifies the article. A network trained on those pages
alone would overfit to a site's template, so the data is augmented by placing their articles in
synthetic layouts. These vary the positions of menus, notices, adverts and comments, and use
informative, misleading or no semantic markup.
"""

import random
from typing import NamedTuple

from barovane.llm.html_blocks import Block

LabelledBlocks = list[tuple[Block, bool]]


class BoilerplateSection(NamedTuple):
    """The markup, allowed positions and content limits of a non-article page section."""

    tags: str
    names: str
    places: str
    leaves: str
    most_blocks: int
    most_words: int
    link_share: float = 0.0


# Tags and class, id or role tokens that sites commonly use for each section.
BOILERPLATE_SECTIONS = (
    BoilerplateSection(
        "header", "header masthead banner topbar logo", "before", "h1 div p", 2, 6, 0.5
    ),
    BoilerplateSection(
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs",
        "before",
        "li div",
        9,
        2,
        1.0,
    ),
    BoilerplateSection(
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal hidden",
        "before after",
        "p div",
        2,
        25,
    ),
    BoilerplateSection(
        "aside",
        "ad ads advert advertisement adsbygoogle sponsor sponsored promo",
        "before inside after",
        "p div",
        1,
        16,
    ),
    BoilerplateSection(
        "aside footer",
        "share sharing social tags pagination pager",
        "inside after",
        "li div",
        4,
        3,
        1.0,
    ),
    BoilerplateSection(
        "",
        "comment comments reply replies respond discussion disqus",
        "inside after",
        "p div li h3",
        6,
        50,
    ),
    BoilerplateSection(
        "aside",
        "sidebar side widget related recommended popular complementary",
        "before after",
        "li p h3",
        6,
        30,
        0.6,
    ),
    BoilerplateSection(
        "form button",
        "form search login signup subscribe newsletter",
        "before inside after",
        "label p div",
        3,
        8,
    ),
    BoilerplateSection(
        "footer",
        "footer foot copyright legal contentinfo",
        "after",
        "p div li",
        3,
        16,
        0.3,
    ),
)
ARTICLE_MARKERS = (
    "article",
    ".article",
    ".post",
    ".entry",
    ".story",
    "main",
    ".main",
    ".content",
)

_BOILERPLATE_MARKERS = frozenset(
    marker
    for spec in BOILERPLATE_SECTIONS
    for marker in [*spec.tags.split(), *(f".{name}" for name in spec.names.split())]
)
# A header inside an article contains the headline, so it is not treated as boilerplate.
_HEADER_MARKERS = frozenset({"header", ".header"})
_LAYOUT_MARKERS = (
    "div",
    "section",
    "table tr td",
    "div .container",
    "div .wrapper",
    "div .row .col",
    "div .page",
)
_BODY_LEAF_TAGS = ("p",) * 8 + (
    "div",
    "h2",
    "h3",
    "ul li",
    "ol li",
    "blockquote",
    "pre",
    "table tr td",
    "p b",
)
_MIN_PROSE_WORDS = 20
_MAX_SYNTHETIC_BLOCKS = 24


def labels_from_markup(blocks: list[Block]) -> LabelledBlocks | None:
    """Return ``(block, is_article)`` pairs, or None if the markup identifies no article."""
    for marker in ARTICLE_MARKERS:
        labels = [
            marker in block.path
            and block.path & _BOILERPLATE_MARKERS <= _HEADER_MARKERS
            for block in blocks
        ]
        if any(labels):
            return list(zip(blocks, labels))
    return None


def article_texts(blocks: list[Block]) -> list[str]:
    """Return a page's article texts for augmentation, falling back to its long prose blocks."""
    if labelled := labels_from_markup(blocks):
        return [block.text for block, is_article in labelled if is_article]
    return [block.text for block in blocks if block.text.count(" ") >= _MIN_PROSE_WORDS]


class SyntheticPageGenerator:
    """Generates labelled synthetic pages from real article texts."""

    def __init__(self, articles: list[list[str]], seed: int):
        self.articles = articles
        self.random = random.Random(seed)

    def page(self) -> LabelledBlocks:
        """Generate a page with a random layout. One page in six has no semantic markup."""
        has_markup = self._chance(5 / 6)
        outer_path = self._layout()
        column_path = (
            outer_path | {self.random.choice(ARTICLE_MARKERS[-3:])}
            if has_markup and self._chance(0.3)
            else outer_path
        )
        article_path = column_path | self._layout()
        if has_markup and self._chance(0.85):
            article_path |= {
                "article" if self._chance(0.5) else self.random.choice(ARTICLE_MARKERS)
            }
        sections = [[(block, True)] for block in self._article(article_path)]
        before, after = [], []
        for spec in BOILERPLATE_SECTIONS:
            if not self._chance(0.55):
                continue
            position = self.random.choice(spec.places.split())
            if position == "inside" and has_markup:
                sections.insert(
                    self.random.randint(1, len(sections)),
                    self._furniture(spec, article_path, True),
                )
            else:
                path = (
                    column_path
                    if spec.tags != "header" and self._chance(0.5)
                    else outer_path
                )
                (before if position == "before" else after).append(
                    self._furniture(spec, path, has_markup)
                )
        return [
            labelled for section in [*before, *sections, *after] for labelled in section
        ]

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _layout(self) -> frozenset[str]:
        """Sample non-semantic markers: common wrappers and occasionally a random class name."""
        markers = " ".join(
            self.random.sample(_LAYOUT_MARKERS, self.random.randrange(3))
        ).split()
        return frozenset(markers + [f".{self.random.random()}"] * self._chance(0.3))

    def _words(self, max_words: int) -> str:
        text = self.random.choice(self.random.choice(self.articles))
        return " ".join(text.split(" ", max_words)[: self.random.randint(1, max_words)])

    def _article(self, path: frozenset[str]) -> list[Block]:
        texts = self.random.choice(self.articles)[:_MAX_SYNTHETIC_BLOCKS]
        # Simulate long runs of short blocks (interviews, verse, lists), which the sample may lack.
        if self._chance(0.2):
            texts = [
                self._words(8)
                for _ in range(self.random.randint(1, _MAX_SYNTHETIC_BLOCKS))
            ]
        blocks = []
        if self._chance(0.8):
            header_markers = (
                {"header"} if "article" in path and self._chance(0.3) else set()
            )
            blocks.append(Block(self._words(12), path | {"h1"} | header_markers))
        for text in texts:
            leaf = self.random.choice(_BODY_LEAF_TAGS)
            text = self._words(8) if leaf in ("h2", "h3") else text
            blocks.append(
                Block(
                    text,
                    path.union(leaf.split()),
                    self.random.random() / 3 * self._chance(0.2),
                )
            )
        return blocks

    def _furniture(
        self, spec: BoilerplateSection, path: frozenset[str], has_markup: bool
    ) -> LabelledBlocks:
        path |= self._layout()
        if has_markup and spec.tags and self._chance(0.4):
            path |= {self.random.choice(spec.tags.split())}
        elif has_markup:
            path |= {"div", f".{self.random.choice(spec.names.split())}"}
        # Comments and teasers are often marked up as articles themselves.
        if has_markup and spec.most_words >= 30 and self._chance(0.3):
            path |= {self.random.choice(ARTICLE_MARKERS)}
        blocks = []
        for _ in range(self.random.randint(1, spec.most_blocks)):
            leaf = self.random.choice(spec.leaves.split())
            is_link = self._chance(spec.link_share)
            markers = [leaf, *["ul"] * (leaf == "li"), *["a"] * is_link]
            blocks.append(
                (
                    Block(
                        self._words(spec.most_words),
                        path.union(markers),
                        float(is_link),
                    ),
                    False,
                )
            )
        return blocks
