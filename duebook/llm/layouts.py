"""Synthetic annotated pages for training the extractor when no labelled crawl data is available.

Each page places an article among menus, ads, comments and other boilerplate in a random layout, so
the labels are known by construction. Real sites identify their sections with semantic elements,
with descriptive class names, or not at all, and all three styles are generated. The features ignore
wording, so the text is a placeholder.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.markup import ANNOTATION_ATTRIBUTE, ATTRIBUTE_KINDS
from duebook.llm.tasks import map_batches

_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}


def generate_synthetic_pages(spark: SparkSession, n_pages: int) -> DataFrame:
    """Deterministically generate ``n_pages`` annotated pages in the ``html`` column."""

    def generate_batch(batch):
        return {"html": [generate_page(seed) for seed in batch["id"].to_pylist()]}

    return map_batches(spark.range(n_pages), generate_batch, "html string")


def generate_page(seed: int) -> str:
    """Generate one annotated HTML page from ``seed``."""
    return _SyntheticSite(seed).page()


class _SyntheticSite(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._semantic = self.choice([0, 0, 0.6, 1, 1])
        self._named = self.choice([0, 0.8, 1, 1, 1])
        self._busy = self.choice([0, 0.3, 0.3, 0.6, 0.6, 1, 1])
        self._paragraph = self.choice(["p"] * 7 + ["div"])

    def page(self) -> str:
        content = self._around(
            self._article(), self._advert, self._menu, self._notice, self._extras
        )
        content = self._wrap(
            content + self._some(self._comments, 0.6) + self._some(self._form, 0.2)
        )
        body = self._wrap(
            self._around(content, self._sidebar, self._sidebar, self._advert)
        )
        header = self._some(self._header, 1) + self._some(self._menu, 1.5)
        header += self._some(self._advert, 0.5) + "<input><button></button>" * (
            self.random() < 0.1
        )
        page = header + body + self._some(self._footer, 2)
        page = self._grid(content) if self.random() < 0.08 else page
        page = self._wrap(self._around(page, self._notice, self._hidden))
        page = f"<form>{page}</form>" if self.random() < 0.04 else page
        return f'<html><body {ANNOTATION_ATTRIBUTE}="1">{page}</body></html>'

    def _grid(self, content: str) -> str:
        """Build a table-based layout whose sections can be distinguished only by position."""

        def render_optional_cell(inner_html: str, probability: float) -> str:
            return f'<td {ANNOTATION_ATTRIBUTE}="0">{inner_html}</td>' * (
                self.random() < probability
            )

        content_row = f"{render_optional_cell(self._links(), 0.9)}<td>{content}</td>{render_optional_cell(self._sidebar(), 0.3)}"
        rows = (
            render_optional_cell(self._note(1, 8), 0.8),
            content_row,
            render_optional_cell(self._note(3, 30), 0.8),
        )
        return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"

    def _article(self) -> str:
        blocks = [self._block() for _ in range(self.choice([1, 1, 2, 3, 5, 8, 12, 25]))]
        for builder in (
            self._advert,
            self._extras,
            self._appeal,
            self._sidebar,
            self._notice,
        ):
            blocks.insert(
                self.randint(0, len(blocks)), self._some(builder, 0.2, named=True)
            )
        for builder in (self._hidden, self._form):
            blocks.insert(self.randint(0, len(blocks)), self._some(builder, 0.2))
        if self.random() < 0.15:
            split_index = self.randint(0, len(blocks))
            sections = blocks[:split_index], blocks[split_index:]
            blocks = [f"<section>{''.join(section)}</section>" for section in sections]
        body = self._wrap("".join(blocks), table=False)

        heading_tag = self.choice(["h1"] * 6 + ["h2"])
        title = self._link(14) if self.random() < 0.15 else self._words(1, 14)
        title = f"<{heading_tag}>{title}</{heading_tag}>" * (
            self.random() < (0.9 if self._busy else 0.5)
        )
        title += self._some(
            lambda: self._part("extra", self._line(2, 8), named=True), 0.3
        )
        if self.random() < 0.2:
            title = self._element("header", title, named=True)
        footer_builders = (self._comments, self._footer, self._menu)
        footer = "".join(
            self._some(footer_builder, 0.2, named=True)
            for footer_builder in footer_builders
        )
        if self.random() < (0.08 if self._busy else 0.6):
            return title + body + footer
        if self.random() < 0.1:
            return self._wrap(title, table=False) + self._element(
                "content", body + footer
            )
        return self._element("content", title + body + footer)

    def _block(self) -> str:
        items = [self._line(1, 14) for _ in range(self.randint(2, 5))]
        cells = "".join(f"<td>{self._words(1, 3)}</td>" for _ in items)
        block_weights = {
            f"<{self._paragraph}>{self._line(15, 130)}</{self._paragraph}>": 24,
            f"<{self._paragraph}>{self._line(1, 14)}</{self._paragraph}>": 8,
            f"<h2>{self._words(1, 8)}</h2>": 3,
            f"<ul><li>{'<li>'.join(items)}</ul>": 2,
            f"<blockquote><p>{self._words(5, 50)}</p></blockquote>": 1,
            f"<pre>{self._words(3, 60)}</pre>": 1,
            f"<div><pre>{self._words(3, 60)}</pre><button></button></div>": 0.3,
            f"<p>{self._line(5, 80)}<button></button></p>": 0.3,
            f"<table><tr>{cells}<tr>{cells}</table>": 1,
            f"{self._line(1, 90)}<hr>": 1 if self._busy else 8,
        }
        return self.choices([*block_weights], [*block_weights.values()])[0]

    def _header(self) -> str:
        tag = self.choice(["h1", "div", "p"])
        site_name = self.choice([self._link(), self._words(1, 3)])
        tagline = self._some(lambda: self._note(3, 14), 0.6)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(self._menu, 0.8)}",
        )

    def _menu(self, named: bool = False) -> str:
        return self._part("menu", self._links(3), named)

    def _footer(self, named: bool = False) -> str:
        return self._part(
            "footer", self._some(self._links, 0.6) + self._note(3, 50), named
        )

    def _sidebar(self, named: bool = False) -> str:
        n_widgets = self.randint(1, 3)
        widgets = (
            self.choice([self._links(9), self._note(8, 70)]) for _ in range(n_widgets)
        )
        return self._part(
            "sidebar", "".join(self._heading() + widget for widget in widgets), named
        )

    def _notice(self, named: bool = False) -> str:
        button = self.choice(
            ["", self._link(), f"<button>{self._words(1, 2)}</button>"]
        )
        return self._part("notice", self._note(6, 60) + button, named)

    def _advert(self, named: bool = False) -> str:
        return self._part(
            "advert", self.choice([self._note(1, 40), self._link(12)]), named
        )

    def _extras(self, named: bool = False) -> str:
        teaser = self._some(lambda: self._note(8, 30), 0.3)
        inner_html = self._heading() + self._links(10) + teaser
        return self._part("extra", inner_html, named and bool(teaser))

    def _appeal(self, named: bool = False) -> str:
        inner_html = self._heading() + self._note(4, 40) + self._some(self._link, 0.6)
        return self._part(self.choice(["form", "extra"]), inner_html, named)

    def _form(self) -> str:
        label = f"<label>{self._words(1, 4)}</label>" * (self.random() < 0.5)
        controls = f"{label}<input><button>{self._words(1, 2)}</button>"
        inner_html = self._some(lambda: self._note(4, 30), 1.2) + controls
        return self.choice(
            [
                self._part("form", inner_html),
                f'<div {ANNOTATION_ATTRIBUTE}="0">{inner_html}</div>',
            ]
        )

    def _hidden(self) -> str:
        tag = self.choice(["div", "p"])
        return f'<{tag} hidden {ANNOTATION_ATTRIBUTE}="0">{self._words(2, 80)}</{tag}>'

    def _comments(self, named: bool = False) -> str:
        tag = self.choice(["div", "article", "li"])
        has_byline = self.random() < 0.8
        mark_each_comment = self.random() < 0.5 * self._named
        author = self.choice([self._link(), self._words(1, 4)])
        byline = self.choice([author, f"<div>{author}</div>", f"<p>{author}</p>"])
        comments = []
        body_template = self.choice(["{}", "{}", '<div class="post-body">{}</div>'])
        for _ in range(self.choices([1, 2, 4, 8, 30], [4, 4, 4, 3, 1])[0]):
            inner_html = byline * has_byline + body_template.format(
                f"<p>{self._line(4, 110)}</p>"
            )
            unmarked_comment = f"<{tag}>{inner_html}</{tag}>"
            comments.append(
                self._part("comment", inner_html, True)
                if mark_each_comment
                else unmarked_comment
            )
        if mark_each_comment and self.random() < 0.3:
            return "".join(comments)
        return self._part("comment", self._heading() + "".join(comments), named)

    def _part(self, role: str, inner_html: str, named: bool = False) -> str:
        return self._element(role, inner_html, named, f' {ANNOTATION_ATTRIBUTE}="0"')

    def _element(
        self, role: str, inner_html: str, named: bool = False, annotation: str = ""
    ) -> str:
        """Render an element in the site's style. If ``named``, its tag or class always shows its role."""
        tag = self.choice(["div", "div", "section"] + ["p"] * ("<" not in inner_html))
        classes = "box"
        if role in _SEMANTIC_TAGS and self.random() < self._semantic:
            tag = self.choice(_SEMANTIC_TAGS[role])
            named = self.random() < 0.3
        elif self.random() < self._named:
            named = True
        if named:
            role_keyword = ATTRIBUTE_KINDS[f"{role}_word"].split()[0]
            classes = self.choice(["", "", "", "post-"]) + role_keyword
        return f'<{tag} class="{classes}"{annotation}>{inner_html}</{tag}>'

    def _wrap(self, inner_html: str, table: bool = True) -> str:
        wrapper_weights = {
            inner_html: 10,
            f"<div>{inner_html}</div>": 6,
            f'<div class="content">{inner_html}</div>': 3 * self._named,
            f"<main>{inner_html}</main>": 2 * self._semantic * table,
            f'<div class="has-sidebar">{inner_html}</div>': 0.5
            * self._named
            * ("<h1>" in inner_html),
            f"<table><tr><td>{inner_html}</td></tr></table>": 0.7 * table,
        }
        return self.choices([*wrapper_weights], [*wrapper_weights.values()])[0]

    def _around(self, content: str, *builders) -> str:
        siblings = [content, *(self._some(builder, 0.3) for builder in builders)]
        return "".join(self.sample(siblings, len(siblings)))

    def _some(self, builder, base_rate: float, **options) -> str:
        return builder(**options) if self.random() < base_rate * self._busy else ""

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" * (self.random() < 0.6)

    def _note(self, min_words: int, max_words: int) -> str:
        text = self._line(min_words, max_words)
        return self.choice([text, f"<p>{text}</p>"])

    def _links(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in range(self.randint(2, 7))]
        return self.choice([f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)])

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _line(self, min_words: int, max_words: int) -> str:
        return f"{self._words(min_words, max_words)} {self._link(7) * (self.random() < 0.2)}"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["x" * self.randint(2, 8)] * self.randint(min_words, max_words))
