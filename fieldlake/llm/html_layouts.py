"""Generate synthetic labelled pages by placing text from an unlabelled crawl in random layouts.

A layout identifies its regions with HTML5 tags, descriptive class names, opaque class names or not
at all, so the model learns to use markup hints when present and text structure otherwise. Some
names are deliberately misleading, such as an article section called "discussion".
"""

import random
from collections.abc import Callable
from html import escape
from itertools import cycle, islice

from fieldlake.llm.html_blocks import REGION_WORDS, TOPIC_WORDS

_SEMANTIC_TAGS = {
    "main": ("article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "side": ("aside",),
    "form": ("form",),
}
# Paragraph markup variants and their sampling weights.
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p data-content>{}</p>": 20,
    "<div data-content>{}</div>": 1,
    '<div class="line" data-content>{}</div>': 2,
    "<div data-content><p>{}</p></div>": 2,
}


class _LayoutGenerator:
    def __init__(self, words: list[str], seed: int):
        self._draw = random.Random(seed)
        self._words = cycle([escape(word.strip(".,!?") or word) for word in words])
        self._naming = self._draw.choice(
            ("tags", "tags", "classes", "classes", "codes", "none")
        )
        self._is_named = self._naming in ("tags", "classes")
        (self._paragraph,) = self._draw.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS),
            list(_PARAGRAPH_TEMPLATE_WEIGHTS.values()),
        )

    def _sometimes(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._draw.random() < probability else ""

    def _some(self, **probabilities: float) -> str:
        """Render the named components in order, including each with its given probability."""
        renderers = {
            getattr(self, f"_{name}"): prob for name, prob in probabilities.items()
        }
        return "".join(
            self._sometimes(prob, render) for render, prob in renderers.items()
        )

    def _several(
        self,
        min_count: int,
        max_count: int,
        render: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            render() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(islice(self._words, self._draw.randint(min_words, max_words)))

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._phrase(1, max_words)}</a>'

    def _sentences(self, max_words: int) -> str:
        num_words = round(max_words ** self._draw.uniform(0.3, 1))
        link = self._sometimes(0.25, lambda: f" {self._link(3)} {self._phrase(2, 9)}")
        return (
            self._phrase(num_words, num_words)
            + link
            + self._sometimes(0.93, lambda: ".")
        )

    def _loose_text(self, max_words: int) -> str:
        return self._draw.choice(("{}", "<p>{}</p>")).format(self._sentences(max_words))

    def _box(self, region: str | None, inner_html: str) -> str:
        if self._naming == "none":
            return f"<div>{inner_html}</div>"
        if region is None or not self._is_named or self._draw.random() < 0.05:
            return f'<div class="x{self._draw.randrange(99)}">{inner_html}</div>'
        if self._naming == "tags" and region in _SEMANTIC_TAGS:
            tag = self._draw.choice(_SEMANTIC_TAGS[region])
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._draw.choice(("div", "div", "section"))
        return f'<{tag} class="{self._draw.choice(REGION_WORDS[region].split())}">{inner_html}</{tag}>'

    def _heading(self) -> str:
        (level,) = self._draw.choices((1, 2, 3, 4), (1, 4, 4, 4))
        return f"<h{level}>{self._phrase(1, 3)}</h{level}>"

    def _links(self, max_words: int = 2) -> str:
        if self._draw.random() < 0.35:
            return self._several(
                2, 7, self._link, self._draw.choice((" ", " | ", " · "))
            )
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        site_name = self._draw.choice((self._link(), self._phrase(1, 3)))
        site_name = self._draw.choice(("<h1>{}</h1>", "<div>{}</div>", "{}")).format(
            site_name
        )
        slogan = self._sometimes(0.4, lambda: self._loose_text(12))
        return self._box(
            "header", site_name + slogan + self._sometimes(0.5, self._menu)
        )

    def _advert(self) -> str:
        return self._box(
            "advert", self._loose_text(25) + self._sometimes(0.5, self._link)
        )

    def _notice(self) -> str:
        button = self._sometimes(0.6, lambda: f"<button>{self._phrase(1, 2)}</button>")
        return self._box("notice", self._loose_text(45) + button)

    def _hidden(self) -> str:
        return f"<div hidden>{self._loose_text(40)}</div>"

    def _form(self) -> str:
        fields = f"<label>{self._phrase(1, 4)}</label><input><button>{self._phrase(1, 2)}</button>"
        return (
            f"<form>{self._sometimes(0.5, lambda: self._loose_text(25))}{fields}</form>"
        )

    def _sidebar(self) -> str:
        def render_widget() -> str:
            body = self._links(8) if self._draw.random() < 0.6 else self._loose_text(60)
            return self._sometimes(0.7, self._heading) + body

        return self._box("side", self._several(1, 2, render_widget))

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._draw.choice((self._link(), self._phrase(1, 4)))
            body = self._sometimes(
                0.7, lambda: f"<div>{author}</div>"
            ) + self._loose_text(90)
            return self._draw.choice(wrappers).format(body)

        wrappers = [
            self._draw.choice(("<div>{}</div>", "<li>{}</li>", "<article>{}</article>"))
        ]
        thread = self._sometimes(0.8, self._heading) + self._several(
            1, 6, render_comment
        )
        return self._box("comments", thread + self._sometimes(0.3, self._form))

    def _teasers(self) -> str:
        def render_teaser() -> str:
            return f"<{tag}><h3>{self._link(7)}</h3>{self._loose_text(30)}</{tag}>"

        tag = self._draw.choice(("article", "div"))
        region = self._draw.choice(("side", None))
        return self._box(
            region,
            self._sometimes(0.7, self._heading) + self._several(2, 4, render_teaser),
        )

    def _imprint(self) -> str:
        copyright_text = self._sometimes(0.6, lambda: "© ") + self._sentences(30)
        return self._draw.choice(("{}", "<p>{}</p>")).format(copyright_text)

    def _footer(self) -> str:
        return self._box("footer", self._sometimes(0.5, self._links) + self._imprint())

    def _interrupted(self) -> str:
        class_name = self._draw.choice(REGION_WORDS["advert"].split())
        attribute = self._draw.choice(
            (f'class="{class_name}"', 'style="display: none"')
        )
        before, span_text, after = map(self._sentences, (60, 20, 60))
        return f"{before} <span {attribute}>{span_text}</span> {after}"

    def _passage(self) -> str:
        def mark_content(tag: str, inner_html: str) -> str:
            return f"<{tag} data-content>{inner_html}</{tag}>"

        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: f'<td>{self._phrase(1, 3)}</td>')}</tr>"

        def render_item() -> str:
            return f"<li>{self._draw.choice((self._phrase(1, 8), self._sentences(25)))}</li>"

        renderer_weights = {
            lambda: self._paragraph.format(self._sentences(160)): 30,
            lambda: self._paragraph.format(self._sentences(4)): 3,
            lambda: self._paragraph.format(
                self._sentences(60).replace(" ", " | ", 2)
            ): 1,
            lambda: self._paragraph.format(self._interrupted()): 2,
            lambda: mark_content(
                self._draw.choice(("h2", "h3", "h4")), self._phrase(1, 8)
            ): 4,
            lambda: mark_content(
                self._draw.choice(("ul", "ol")), self._several(2, 5, render_item)
            ): 2,
            lambda: mark_content("blockquote", self._loose_text(50)): 2,
            lambda: mark_content("pre", self._phrase(3, 30)): 1,
            lambda: mark_content("table", self._several(1, 3, render_row)): 1,
        }
        return self._draw.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def _insert(self) -> str:
        # Without descriptive markup, adverts and notices are indistinguishable from the main text.
        renderers = (
            self._form,
            self._hidden,
            self._menu,
            self._advert,
            self._sidebar,
            self._notice,
        )
        return self._draw.choice(renderers if self._is_named else renderers[:3])()

    def _running_text(self) -> str:
        def render_passage() -> str:
            return self._passage() + self._sometimes(0.08, self._insert)

        lead_paragraph = self._paragraph.format(self._sentences(160))
        return lead_paragraph + self._several(
            0, self._draw.choice((2, 9)), render_passage
        )

    def _chapter(self) -> str:
        tag = self._draw.choice(("section", "section", "div"))
        section_name = self._draw.choice(
            (self._draw.choice(sorted(TOPIC_WORDS)), f"x{self._draw.randrange(99)}")
        )
        heading = self._sometimes(
            1 if tag == "div" else 0.8,
            lambda: f"<h2 data-content>{self._phrase(1, 4)}</h2>",
        )
        attribute = self._draw.choice(("id", "id", "class"))
        return f'<{tag} {attribute}="{section_name}">{heading}{self._running_text()}</{tag}>'

    def _story(self) -> str:
        def render_byline() -> str:
            return self._box("byline", f"{self._link()} {self._phrase(1, 3)}")

        title = self._phrase(2, 12) + self._sometimes(0.2, lambda: ".")
        if self._draw.random() < 0.15:
            title = f'<a href="/">{title}</a>'
        tag = self._draw.choice(("h1", "h1", "h1", "h2"))
        header = self._sometimes(0.8, lambda: f"<{tag} data-content>{title}</{tag}>")
        header += self._sometimes(0.2, render_byline)
        if self._draw.random() < 0.15:
            header = self._box("header", header)
        template_weights = {
            "{top}{text}": 12,
            "{top}{boxed}": 5,
            "{top}<section>{text}</section><section>{more}</section>": 1,
            "<article>{top}{text}{chapters}</article>": 2,
            "<article>{top}{chapters}</article>": 1,
            '<article>{top}{text}<div class="x1">{more}</div></article>': 1,
            '<div class="part">{top}{text}</div>{insert}<div class="part">{more}</div>': 2,
        }
        text = self._running_text()
        body = self._draw.choices(
            list(template_weights), list(template_weights.values())
        )[0].format(
            top=header,
            text=text,
            boxed=self._box("main", text),
            more=self._running_text(),
            insert=self._insert(),
            chapters=self._several(1, 3, self._chapter),
        )
        probability = 0.15 * self._is_named
        return body + self._some(footer=probability, comments=probability)

    def page(self) -> str:
        top = self._some(notice=0.3, header=0.6, menu=0.7)
        bottom = self._some(footer=0.9, notice=0.2)
        if self._draw.random() < 0.06:
            rows = [top], [self._links(), self._story()], [self._imprint()]
            return "<table>" + "".join(
                "<tr><td>" + "<td>".join(cells) for cells in rows
            )
        article = (
            self._story()
            if self._draw.random() < 0.05
            else self._box("main", self._story())
        )
        before = self._some(sidebar=0.2, menu=0.2, advert=0.4)
        after = self._some(
            advert=0.2, teasers=0.25, comments=0.5, sidebar=0.5, form=0.2
        )
        middle = before + article + after
        if self._draw.random() < 0.5:
            middle = self._box(self._draw.choice(("main", None)), middle)
        return f"<html><body>{top}{middle}{bottom}</body></html>"


def generate_labelled_page(words: list[str], seed: int) -> str:
    """Generate an HTML page from ``words``, with its main text marked by ``data-content``."""
    return _LayoutGenerator(words, seed).page()
