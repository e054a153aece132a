"""Synthetic pages with known main text, used to train the extractor when no labelled pages are available.

The text is random apart from a few cue words, so the model learns structure. Pages use semantic tags, descriptive
class names or neither. Articles range from one line to many screens, with boilerplate around and inside them.
"""

from __future__ import annotations

import string
from random import Random

from tillwatch.llm.dom import CONTENT_WORDS, CUE_WORDS, BOILERPLATE_WORDS, HEADER_WORDS


def example_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    layout = _PageLayout(seed)
    return layout.page(), "\n\n".join(layout.main_blocks)


class _PageLayout:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self.main_blocks: list[str] = []

    def page(self) -> str:
        choice = self._random.choice
        if self._chance(0.08):
            return self._wrapped(
                "".join(self._fragment() for _ in range(choice([1, 1, 2, 4])))
            )
        if self._style != "bare" and self._chance(0.15):
            top = self._some(self._menu, self._notice, chance=0.4) + self._some(
                self._article
            )
            return top + self._some(
                self._comments, self._sidebar, self._footer, chance=0.4
            )
        logo = self._leaf(
            choice(["div", "p", "h2", "h2", "h1"]),
            4,
            linked=self._style == "bare" or self._chance(0.5),
        )
        header = self._box(
            logo + self._some(self._links, lambda: self._leaf("p", 8)),
            "header",
            HEADER_WORDS,
        )
        masthead = self._some(self._notice, lambda: header, self._menu, self._notice)
        left_column = self._some(self._sidebar, self._menu, chance=0.2)
        articles = "".join(
            self._article()
            for _ in range(1 if self._style == "bare" else choice([1] * 15 + [2]))
        )
        main_column = (
            self._some(self._menu, self._notice, chance=0.2)
            + articles
            + self._some(self._comments)
        )
        if self._chance(0.5):
            main_column = self._box(main_column, "main", CONTENT_WORDS)
        content = self._wrapped(
            left_column + main_column + self._some(self._sidebar, self._notice)
        )
        body = self._wrapped(
            masthead
            + content
            + self._some(self._footer, chance=0.8)
            + self._some(self._notice)
        )
        template = choice(
            ["{}"] * 8 + ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
        )
        return f"<html><head><title>{self._words(8)}</title></head><body>{template.format(body)}</body></html>"

    def _article(self) -> str:
        has_hints = self._style != "bare"
        title = (
            self._main(self._random.choice(["h1"] * 5 + ["h2"]), 12)
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.2):
            title = self._box(title, "header", HEADER_WORDS)
        n_paragraphs = self._random.choice(
            [1, 1, 2, 3, 5, 8, 20] if has_hints else [4, 6, 10, 20]
        )
        max_words = self._random.choice(
            [3, 15, 60, 200] if has_hints else [60, 100, 200]
        )
        tag = self._random.choice(["p"] * 5 + ["div"])
        parts = []
        for _ in range(n_paragraphs):
            parts.append(
                self._main(tag, max_words) + self._some(self._aside_in_text, chance=0.2)
            )
            parts.append(
                self._some(
                    self._notice if has_hints else self._menu, self._menu, chance=0.05
                )
            )
        if self._chance(0.15):
            parts = [
                f"<section>{''.join(parts[i : i + 4])}</section>"
                for i in range(0, len(parts), 4)
            ]
        body = (
            self._box("".join(parts), "div", CONTENT_WORDS)
            if self._chance(0.3)
            else "".join(parts)
        )
        boilerplate = self._some(
            self._footer, self._sidebar, self._comments, chance=0.12 * has_hints
        )
        inner_html = title + body + boilerplate
        if self._chance(0.08 * has_hints):
            return inner_html
        return self._box(
            inner_html,
            self._random.choice(["article"] * 4 + ["main", "div"]),
            CONTENT_WORDS,
        )

    def _fragment(self) -> str:
        """Generate a block for a page that contains only main text."""
        tag = self._random.choice(["p", "p", "div", "h1", "span"])
        return (
            self._main(tag, self._random.choice([3, 80]))
            + "<hr>"
            + self._some(self._aside_in_text, chance=0.2)
        )

    def _aside_in_text(self) -> str:
        """Generate non-paragraph article content, such as a heading, list or table."""
        count = self._random.randint(1, 4)
        match self._random.choice(
            ["heading", "heading", "list", "table", "quote", "figure", "run", "code"]
        ):
            case "heading":
                return self._main("h2", 6)
            case "list":
                return f"<ul>{''.join(self._main('li', 12) for _ in range(count))}</ul>"
            case "table":
                rows = (
                    f"<tr>{self._main('td', 3)}{self._main('td', 3)}</tr>"
                    for _ in range(count)
                )
                return f"<table>{''.join(rows)}</table>"
            case "quote":
                return f"<blockquote>{self._main('p', 30)}</blockquote>"
            case "figure":
                return f"<figure><img>{self._main('figcaption', 10)}</figure>"
            case "run":
                return f"<hr>{self._main('span', 40)}<hr>"
        return self._main("pre", 20)

    def _main(self, tag: str, max_words: int) -> str:
        words = self._cued(self._words(max_words), 0.02).split()
        self.main_blocks.append(" ".join(words))
        for i in (
            range(3, len(words), self._random.choice([6, 20, 1000, 1000]))
            if self._chance(0.4)
            else ()
        ):
            words[i] = self._random.choice(['<a href="/">{}</a>', "<b>{}</b>"]).format(
                words[i]
            )
        inner_html = self._some(lambda: "<b>", chance=0.1) + " ".join(words)
        if self._style != "bare" and self._chance(0.04):
            inner_html = f'<a href="/">{inner_html}</a>'
        return f"<{tag}>{inner_html}</{tag}>"

    def _menu(self) -> str:
        return self._box(self._links(), "nav", BOILERPLATE_WORDS)

    def _links(self) -> str:
        count = self._random.randint(1, 7)
        if self._chance(0.3):
            return " ".join(self._leaf("span", 2, linked=True) for _ in range(count))
        return f"<ul>{''.join(self._leaf('li', 4, linked=True) for _ in range(count))}</ul>"

    def _notice(self) -> str:
        text = self._leaf(
            self._random.choice(["p", "span", "span"]),
            15 if self._style == "bare" else 50,
            cue=0.5,
        )
        link = self._some(lambda: self._leaf("span", 3, linked=True))
        return self._box(
            text + link,
            self._random.choice(["div", "div", "aside", "form"]),
            BOILERPLATE_WORDS,
        )

    def _sidebar(self) -> str:
        def teaser() -> str:
            return self._box(
                self._leaf("h3", 8, linked=True) + self._leaf("p", 25),
                "article",
                CONTENT_WORDS,
            )

        parts = self._some(
            self._links,
            teaser,
            teaser,
            lambda: self._leaf("p", 25 if self._style == "bare" else 120),
        )
        return self._box(
            self._leaf("h3", 3, cue=0.5) + parts, "aside", BOILERPLATE_WORDS
        )

    def _comments(self) -> str:
        def comment() -> str:
            text = self._leaf("p", 25 if self._style == "bare" else 150)
            author = self._some(
                lambda: self._leaf("div", 3, linked=True),
                chance=1 if self._style == "bare" else 0.5,
            )
            inner_html = author + (
                self._box(text, "div", CONTENT_WORDS) if self._chance(0.3) else text
            )
            return self._box(
                inner_html, self._random.choice(["div", "article"]), BOILERPLATE_WORDS
            )

        thread = "".join(comment() for _ in range(self._random.randint(1, 5)))
        return self._box(
            self._some(lambda: self._leaf("h2", 3, cue=0.7)) + thread,
            "div",
            BOILERPLATE_WORDS,
        )

    def _footer(self) -> str:
        text = self._leaf(
            self._random.choice(["p", "span"]),
            15 if self._style == "bare" else 60,
            cue=0.5,
        )
        return self._box(text + self._some(self._links), "footer", BOILERPLATE_WORDS)

    def _box(self, inner_html: str, tag: str, class_names: frozenset[str]) -> str:
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and tag != "div" and self._chance(0.85):
            return f"<{tag}>{inner_html}</{tag}>"
        prefix = self._some(
            lambda: f"{self._random.choice(sorted(CONTENT_WORDS))}-", chance=0.15
        )
        return f'<div class="{prefix}{self._random.choice(sorted(class_names))}">{inner_html}</div>'

    def _wrapped(self, inner_html: str) -> str:
        depth = self._random.choice([0, 0, 0, 1, 2, 4])
        return "<div>" * depth + inner_html + "</div>" * depth

    def _leaf(
        self, tag: str, max_words: int, linked: bool = False, cue: float = 0
    ) -> str:
        text = self._cued(self._words(max_words), cue)
        return (
            f'<{tag}><a href="/">{text}</a></{tag}>'
            if linked
            else f"<{tag}>{text}</{tag}>"
        )

    def _cued(self, text: str, probability: float) -> str:
        return (
            self._some(
                lambda: f"{self._random.choice(sorted(CUE_WORDS))} ", chance=probability
            )
            + text
        )

    def _words(self, max_words: int) -> str:
        word = "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(2, 8))
        )
        return " ".join([word] * self._random.randint(1, max_words))

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
