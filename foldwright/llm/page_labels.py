"""Generate labelled training pages from a crawl without manual annotation.

Pages that identify their article with semantic markup are labelled from that markup. This only covers
layouts that use such markup, so each page's text is also rendered into random synthetic layouts, with and
without it, where the main text is known by construction. As on real sites, class names can be misleading:
article wrappers may be named like sidebars or comments, and boilerplate may match no known hint word.
"""

from collections.abc import Callable, Iterator
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from foldwright.llm.dom import (
    HINT_WORDS,
    BOILERPLATE_HINTS,
    Node,
    get_article_relations,
    flag_title_containers,
    parse_page,
)
from foldwright.llm.tables import text_or_empty

_NEUTRAL_NAMES = (
    "wrapper",
    "container",
    "row",
    "inner",
    "page",
    "box",
    "layout has-sidebar",
)


def generate_labelled_pages(
    pages: DataFrame,
    max_pages: int = 200,
    num_layouts: int = 900,
    max_paragraphs: int = 8,
    html_column: str = "html",
) -> DataFrame:
    """Return ``html, main_text`` examples from a hash-based sample of up to ``max_pages`` pages.

    The result includes about ``num_layouts`` synthetic layouts in total. Each synthetic article contains
    up to ``max_paragraphs`` complete text blocks from its source page.
    """
    html_df = pages.select(text_or_empty(html_column).alias("html")).where("html != ''")

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted(
            {html for batch in batches for html in batch["html"].to_pylist()}
        )
        for html in sample:
            if examples := list(
                _generate_examples(html, -(-num_layouts // len(sample)), max_paragraphs)
            ):
                yield pa.record_batch(
                    list(map(list, zip(*examples))), ["html", "main_text"]
                )

    return (
        html_df.orderBy(xxhash64("html"))
        .limit(max_pages)
        .mapInArrow(label_pages, "html string, main_text string")
    )


def _generate_examples(
    html: str, num_layouts: int, max_paragraphs: int
) -> Iterator[tuple[str, str]]:
    nodes = parse_page(html)
    if article_blocks := _extract_article_blocks(nodes):
        yield html, "\n".join(article_blocks)
    if blocks := article_blocks or [node.text for node in nodes if node.text]:
        rng = Random(html)
        for _ in range(num_layouts):
            yield _SyntheticLayout(
                rng,
                rng.sample(blocks, rng.randint(1, min(len(blocks), max_paragraphs))),
            ).page()


def _extract_article_blocks(nodes: list[Node]) -> list[str]:
    is_content = [False] * len(nodes)
    relations = get_article_relations(nodes)
    contains_title = flag_title_containers(nodes)
    for index, node in enumerate(nodes):
        is_candidate = relations[index] == "inside" and (
            is_content[node.parent] or relations[node.parent] == "holds"
        )
        is_content[index] = is_candidate and (
            contains_title[index] or not node.hints & BOILERPLATE_HINTS
        )
    return [node.text for node, keep in zip(nodes, is_content) if keep and node.text]


class _SyntheticLayout:
    """Builds a random page around the given text blocks. Other text is random words, numbered per phrase."""

    def __init__(self, rng: Random, blocks: list[str]) -> None:
        self._random = rng
        self._paragraphs = blocks
        self._words = " ".join(self._paragraphs).split()
        self._semantic = rng.random() < 0.55
        self._phrases = 0
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        middle = self._misnamed(
            self._misnamed(self._article())
            + self._some(0.4, self._comments, self._furniture)
        )
        if self._random.random() < 0.4:
            middle = self._region("main", "content", middle)
        if not self._semantic and self._random.random() < 0.15:
            middle = f"<table><tr><td>{self._links()}<td>{middle}</table>"
        middle = (
            self._some(0.2, self._sidebar) + middle + self._some(0.4, self._sidebar)
        )
        top = self._some(0.5, self._masthead, self._menu, self._furniture) + self._some(
            0.15, self._stray
        )
        bottom = self._some(0.15, self._stray) + self._some(
            0.5, self._furniture, self._footer
        )
        body = self._misnamed(
            self._wrapped(top + self._misnamed(self._wrapped(middle)) + bottom)
        )
        return f"<body>{body}</body>", "\n".join(self._main_text)

    def _article(self) -> str:
        title = (
            f"<h1>{self._content(self._phrase(8))}</h1>"
            if self._random.random() < 0.85
            else ""
        )
        if title and self._semantic and self._random.random() < 0.25:
            title = self._region("header", "heading", title)
        parts = [
            self._paragraph(text) + self._some(0.06, self._furniture, self._sidebar)
            for text in self._paragraphs
        ]
        ending = self._some(0.15, self._footer, self._comments, self._furniture)
        tag = self._random.choice(["article", "article", "article", "main"])
        inner = (
            title
            + self._wrapped("".join(parts), (*_NEUTRAL_NAMES, *HINT_WORDS["content"]))
            + ending
        )
        if self._random.random() < 0.12:
            tag = tag if self._semantic else "div"
            return f"<{tag} class='{self._word('content')} {self._word(*sorted(BOILERPLATE_HINTS))}-open'>{inner}</{tag}>"
        return self._region(tag, "content", inner, unnamed=0.3)

    def _misnamed(self, inner: str) -> str:
        if self._random.random() >= 0.1:
            return inner
        hint_word = self._word("furniture", "furniture", "discussion")
        css_class = self._random.choice(
            [hint_word, f"{self._word('content')}-{hint_word}"]
        )
        return self._random.choice(
            [
                f"<form>{inner}</form>",
                *[f"<div class='{css_class}-wrap'>{inner}</div>"] * 3,
            ]
        )

    def _word(self, *hints: str) -> str:
        return self._random.choice(HINT_WORDS[self._random.choice(hints)])

    def _paragraph(self, text: str) -> str:
        templates = {
            "<p>{}</p>": 20,
            "<p><a href=/>{}</a></p>": self._semantic,
            "<h2>{}</h2>": 1,
            "<h3>{}</h3>": 1,
            "<ul><li>{}</li></ul>": 2,
            "<ol><li>{}</li></ol>": 1,
            "<dl><dd>{}</dd></dl>": 0.5,
            "<blockquote><p>{}</p></blockquote>": 1,
            "<pre>{}</pre>": 1,
            "<figure><figcaption>{}</figcaption></figure>": 0.5,
            "<table><tr><td>{}</td></tr></table>": 1,
            "<section><p>{}</p></section>": 1,
            "<div>{}</div>": 2,
            "{}<br>": 2,
        }
        return self._random.choices(list(templates), list(templates.values()))[
            0
        ].format(self._content(text))

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "p", "div"])
        return self._region(
            "header",
            "heading",
            f"<{tag}>{self._filler(6)}</{tag}>" + self._some(0.5, self._menu),
        )

    def _menu(self) -> str:
        return self._region("nav", "furniture", self._links(), unnamed=0.4)

    def _sidebar(self) -> str:
        inner = f"<h3>{self._filler(4)}</h3>" + self._some(
            0.6, self._links, self._prose
        )
        return self._region(
            "aside", "furniture", self._wrapped(inner, ("content", "box", "inner"))
        )

    def _footer(self) -> str:
        return self._region(
            "footer",
            "furniture",
            self._filler(20) + self._some(0.4, self._links, self._prose),
        )

    def _furniture(self) -> str:
        if self._random.random() < 0.2:
            tag = self._random.choice(["ins", "span", "a"])
            return f"<br><{tag} class={self._word('furniture')}>{self._filler(40)}</{tag}><br>"
        inner = (
            self._prose(self._random.choice([40, 600]))
            if self._random.random() < 0.5
            else self._filler(40)
        )
        return (
            f"<form>{inner}</form>"
            if self._random.random() < 0.15
            else self._region(None, "furniture", inner)
        )

    def _stray(self) -> str:
        """Return boilerplate identifiable only by position: prose (semantic layouts only) or a short line."""
        inner = (
            self._random.choice([self._prose(), self._filler(12)])
            if self._semantic
            else self._filler(10)
        )
        return self._random.choice(["<div>{}</div>", "{}<br>"]).format(inner)

    def _comments(self) -> str:
        template = self._random.choice(
            [
                "<div class=comment>{}</div>",
                "<article>{}</article>",
                "<div>{}</div>",
                "{}",
            ]
        )
        template = template.format(
            self._wrapped("{}", ("content", "text", "comment-content"))
        )
        max_words = self._random.choice([30, 90, 1500])
        entries = "".join(
            template.format(self._prose(max_words))
            for _ in range(self._random.randint(1, 5))
        )
        return self._region(None, "discussion", f"<h3>{self._filler(3)}</h3>{entries}")

    def _links(self) -> str:
        links = [
            f"<a href=/>{self._filler(4)}</a>"
            for _ in range(self._random.randint(1, 4))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._random.random() < 0.6
            else " | ".join(links) + "<br>"
        )

    def _prose(self, max_words: int = 90) -> str:
        return f"<p>{self._filler(max_words)}</p>"

    def _region(
        self, tag: str | None, hint: str, inner: str, unnamed: float = 0
    ) -> str:
        if tag and self._semantic:
            return f"<{tag}>{inner}</{tag}>"
        classes = (
            _NEUTRAL_NAMES if self._random.random() < unnamed else HINT_WORDS[hint]
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f"<{tag} class='{self._random.choice(classes)}'>{inner}</{tag}>"

    def _wrapped(self, inner: str, classes: tuple[str, ...] = _NEUTRAL_NAMES) -> str:
        return (
            f"<div class='{self._random.choice(classes)}'>{inner}</div>"
            if self._random.random() < 0.3
            else inner
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build() for build in builders if self._random.random() < probability
        )

    def _content(self, text: str) -> str:
        self._main_text.append(text)
        return escape(text)

    def _filler(self, max_words: int) -> str:
        return escape(self._phrase(max_words))

    def _phrase(self, max_words: int) -> str:
        self._phrases += 1
        return " ".join(
            [
                *self._random.choices(
                    self._words, k=self._random.randint(1, max_words)
                ),
                str(self._phrases),
            ]
        )
