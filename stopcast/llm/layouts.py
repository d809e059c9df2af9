"""Synthetic labelled pages, generated by filling random HTML layouts with text from the corpus.

A layout surrounds an article with boilerplate: menus, notices, adverts, forms and comments. These
are identified by semantic tags, by class names or not at all, so that a model has to learn structure
as well as markup. Article and boilerplate use the same prose, so the text does not leak the label.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from stopcast.llm.dom import CUE_KINDS, MAIN_CONTENT_ATTRIBUTE

_SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form",
    "comment": "section",
}


def _render_element(
    tag: str, inner_html: str, css_class: str = "", mark: int | None = None
) -> str:
    label_attr = "" if mark is None else f' {MAIN_CONTENT_ATTRIBUTE}="{mark}"'
    return f'<{tag} class="{css_class}"{label_attr}>{inner_html}</{tag}>'


class _PageGenerator:
    """Generates one random HTML page."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.prose = paragraphs
        self.random = random.Random(seed)
        self.semantic = self.random.choice([0, 0, 0.6, 1, 1])
        self.named = self.random.choice([0, 0.7, 1, 1])

    def _often(self, probability: float) -> bool:
        return self.random.random() < probability

    def _some(
        self, min_count: int, max_count: int, *builders: Callable[[], str]
    ) -> str:
        return "".join(
            self.random.choice(builders)()
            for _ in range(self.random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        words = self.random.choice(self.prose).split(maxsplit=max_words)
        return escape(" ".join(words[: self.random.randint(min_words, max_words)]))

    def _name(self, kind: str) -> str:
        return (
            self.random.choice(CUE_KINDS[kind].split())
            if self._often(self.named)
            else ""
        )

    def _frame(self, kind: str, inner_html: str) -> str:
        tag = _SEMANTIC_TAGS.get(kind, "div") if self._often(self.semantic) else "div"
        omit_class = tag not in ("div", "section") and self._often(0.6)
        return _render_element(
            tag, inner_html, "" if omit_class else self._name(kind), mark=0
        )

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._words(1, max_words)}</a> "

    def _links(self, max_words: int = 2) -> str:
        if self._often(0.3):
            return self._some(2, 7, lambda: self._link(max_words) + "| ")
        return _render_element(
            "ul", self._some(2, 7, lambda: _render_element("li", self._link(max_words)))
        )

    def _remark(self) -> str:
        text = self._words(3, self.random.choice([12, 40, 120]))
        text += " " + self._some(0, 1, self._link)
        return _render_element("p", text) if self._often(0.5) else text

    def _heading(self) -> str:
        return _render_element(
            self.random.choice(["h2", "h3", "h4"]), self._words(1, 8)
        )

    def _paragraph(self) -> str:
        text = self._words(2, self.random.choice([10, 400, 400, 400]))
        link = f" {self._link(4)}{self._words(4, 40)}" if self._often(0.15) else ""
        return _render_element("p", text + link)

    def _menu(self) -> str:
        return self._frame("navigation", self._links())

    def _advert(self) -> str:
        if self.named == 1 and self._often(0.3):
            return _render_element(
                "p", self._words(2, 30), self._name("advert"), mark=0
            )
        return self._frame("advert", self._remark())

    def _notice(self) -> str:
        buttons = self._some(0, 2, lambda: _render_element("button", self._words(1, 2)))
        return self._frame("notice", self._remark() + buttons)

    def _social(self) -> str:
        return self._frame("social", self._links())

    def _form(self) -> str:
        controls = (
            _render_element(tag, self._words(1, 4)) for tag in ("label", "button")
        )
        intro = self._some(0, 2, self._heading, self._remark)
        return self._frame("form", intro + "".join(controls))

    def _teaser(self) -> str:
        tag = "article" if self._often(self.semantic / 3) else "div"
        return _render_element(
            tag, _render_element("h3", self._link(8)) + self._remark()
        )

    def _sidebar(self) -> str:
        parts = self._some(1, 3, self._teaser, self._remark, lambda: self._links(9))
        return self._frame("aside", self._some(0, 1, self._heading) + parts)

    def _comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        css_class = self._name("comment") * self._often(0.7)
        show_author = self._often(0.6)

        def render_comment() -> str:
            author = _render_element(
                "div", self.random.choice([self._link(), self._words(1, 4)])
            )
            body = self._some(1, 2, self._paragraph, self._remark)
            return _render_element(tag, author * show_author + body, css_class)

        inner_html = self._some(0, 1, self._heading) + self._some(1, 6, render_comment)
        return self._frame("comment", inner_html + self._some(0, 1, self._form))

    def _passage(self) -> str:
        """Render a random list, table, quotation or heading for the article body."""
        items = _render_element(
            "ul", self._some(2, 5, lambda: _render_element("li", self._words(1, 25)))
        )
        row = _render_element(
            "tr", self._some(2, 4, lambda: _render_element("td", self._words(1, 4)))
        )
        quotation = _render_element(
            self.random.choice(["blockquote", "pre", "figure"]), self._remark()
        )
        return self.random.choice(
            [items, _render_element("table", row * 2), quotation, self._heading()]
        )

    def _article(self, headline: str) -> str:
        builders = [self._paragraph] * 8 + [self._passage] * 2 * self._often(0.5)
        if self.named and self._often(0.4):
            builders += [
                self.random.choice(
                    [self._advert, self._sidebar, self._notice, self._form]
                )
            ]
        body = self._paragraph() + self._some(
            0, self.random.choice([1, 6, 6, 30]), *builders
        )
        if self._often(0.12):
            body = body.replace("<p ", "<div ").replace("</p>", "</div>")
        elif self._often(0.06):
            body = self._some(1, 6, lambda: self._words(5, 400) + "<br>")
        if self._often(0.3):
            body = _render_element(
                self.random.choice(["div", "section"]), body, self._name("content")
            )

        header = _render_element(
            "h1" if self._often(0.85) else "h2", headline
        ) * self._often(0.9)
        if header and self._often(0.2):
            header = _render_element(
                "header" if self.semantic else "div", header, self._name("header")
            )
        footer = self._some(
            0, 2, self._social, self._comments, self._footer
        ) * self._often(0.35)
        is_semantic = self._often(self.semantic)
        tag = self.random.choice(["article"] * 3 + ["main"]) if is_semantic else "div"
        css_class = self._name("content") * (tag == "div" or self._often(0.4))
        return _render_element(
            tag, header + body + footer * bool(self.named), css_class, mark=1
        )

    def _header(self) -> str:
        brand = self.random.choice([self._link(), self._words(1, 4)])
        brand = _render_element(self.random.choice(["div", "div", "p", "h1"]), brand)
        return self._frame("header", brand + self._some(0, 2, self._menu, self._remark))

    def _footer(self) -> str:
        return self._frame(
            "footer", self._some(1, 2, self._remark, self._remark, self._links)
        )

    def _wrapped(self, inner_html: str) -> str:
        """Wrap HTML in up to two layout containers, whose class names may suggest boilerplate."""
        for _ in range(self.random.choice([0, 0, 1, 1, 2])):
            tag = (
                "main"
                if "<main" not in inner_html and self._often(self.semantic / 3)
                else "div"
            )
            kind = self.random.choice(["content"] * 5 + ["aside", "navigation"])
            inner_html = _render_element(
                tag, inner_html, self._name(kind) * self._often(0.5)
            )
        return inner_html

    def page(self) -> str:
        headline = self._words(1, 12)
        before = self._some(0, 1, self._sidebar, self._advert, self._menu)
        after = self._some(
            0, 2, self._sidebar, self._comments, self._advert, self._form
        )
        top = self._some(
            0, 3, self._header, self._menu, self._menu, self._notice, self._advert
        )
        bottom = self._footer() * self._often(0.85) + self._notice() * self._often(0.2)
        # Omit the article from some pages, but only if the markup identifies the boilerplate.
        omit_article = max(self.semantic, self.named) == 1 and self._often(0.08)
        content = self._sidebar() if omit_article else self._article(headline)
        middle = self._wrapped(before + content + after)
        body = self._wrapped(top + middle + bottom)
        if self._often(0.05):
            body = self._some(1, 6, self._paragraph, lambda: self._words(1, 400) + " ")
        title = _render_element(
            "title", headline if self._often(0.7) else self._words(1, 6)
        )
        tag = "body" if self._often(0.9) else "html"
        return title + _render_element(
            tag, body, mark=int(MAIN_CONTENT_ATTRIBUTE not in body)
        )


def generate_labelled_page(paragraphs: Sequence[str], seed: int) -> str:
    """Generate a random HTML page from ``paragraphs``, with its main content labelled."""
    return _PageGenerator(paragraphs, seed).page()
