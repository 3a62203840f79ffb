"""Generate labelled training pages for the block classifier, since crawl data is unlabelled.

There are two sources. Pages that mark their article with ``<article>`` or ``<main>`` are labelled from their markup.
Synthetic pages place words from the crawl in random layouts with known sections. These layouts use HTML5 semantic
elements, descriptive class names, or neither, so that the classifier also learns from block structure and order.
"""

import html
import random
import re
import string
from collections.abc import Callable

import numpy as np

from tickflow.llm.html_blocks import PAGE_SECTIONS, Page, parse_blocks

WRAPPER_WORDS = "wrapper container page site layout row col inner box grid section block item list area".split()
PARAGRAPH_TEMPLATES = (
    ["<p>{}</p>"] * 6 + ["<div>{}</div>"] * 2 + ["<div><p>{}</p></div>", "{}<br><br>"]
)
# Common boilerplate phrases, keyed by page section.
BOILERPLATE_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
        "Accept",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!"],
    "sharing": ["Share this article", "Follow us", "Read more"],
    "form": [
        "Subscribe to our newsletter",
        "Your email address",
        "Sign up",
        "Log in",
        "Search",
    ],
    "comments": ["Comments", "Leave a reply", "Reply", "wrote:", "says:", "days ago"],
    "footer": ["© All rights reserved.", "Copyright", "Terms of use", "Contact us"],
}

BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "aside",
    "footer",
    "form",
    "dialog",
    "button",
    "label",
    "select",
}
BOILERPLATE_NAMES = BOILERPLATE_TAGS | {
    f".any {name}" for name in PAGE_SECTIONS if name not in ("article", "header")
}

# Unicode private use character that marks the main content of a synthetic page. It is stripped after parsing.
MAIN_CONTENT_MARKER = "\ue000"

Example = tuple[Page, np.ndarray]


def labelled_by_markup(page: Page) -> Example | None:
    """Return the page with a main-content label per block, or None if its markup does not identify the article."""

    def get_block_mask(ancestor_names: set[str]) -> np.ndarray:
        mask = np.zeros(len(page.texts), bool)
        for name, start, end in page.path:
            mask[start:end] |= name in ancestor_names
        return mask

    header_mask = get_block_mask({"header", ".any header"}) & ~get_block_mask({"h1"})
    for content_tag in ("article", "main"):
        if (
            labels := get_block_mask({content_tag})
            & ~get_block_mask(BOILERPLATE_NAMES)
            & ~header_mask
        ).any():
            return page, labels
    return None


def _as_table_cell(section_html: str) -> str:
    """Wrap a generated section in a table cell, replacing the section's outer element if it has one."""
    match = re.fullmatch(r'<\w+ (class="[^"]*">.*)</\w+>', section_html)
    return f"<td {match[1]}</td>" if match else f"<td>{section_html}</td>"


class SyntheticPageGenerator:
    """Generates labelled synthetic pages, sampling their text from a sequence of words."""

    def __init__(self, words: list[str], seed: int):
        self._chance = random.Random(seed)
        self._words = [
            html.escape(word.replace(MAIN_CONTENT_MARKER, "")) for word in words
        ] or ["word"]
        self._markup = "elements"

    def example(self) -> Example:
        self._markup = self._chance.choice(["elements", "names", "mixed", "none"])
        before = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.65
        )
        after = self._some(
            self._sharing,
            self._comments,
            self._form,
            self._advert,
            self._sidebar,
            chance=0.45,
        )
        article = self._some(
            self._article, chance=1 if self._markup in ("mixed", "none") else 0.93
        )
        columns = [self._wrap(self._some(self._menu, chance=0.15) + article + after)]
        columns.insert(self._chance.randrange(2), self._some(self._sidebar, chance=0.6))
        if self._markup != "elements" and self._chance.random() < 0.2:
            side_builders = self._chance.sample(
                [self._menu, self._sidebar, self._advert], self._chance.randint(1, 2)
            )
            cell_builders = self._chance.sample(
                [self._article, *side_builders], len(side_builders) + 1
            )
            columns = [
                "<table><tr>",
                *(_as_table_cell(build()) for build in cell_builders),
                "</tr></table>",
                after,
            ]
        footer = self._some(self._footer, chance=0.85) + self._some(
            self._notice, self._advert, chance=0.15
        )
        body = (
            self._article()
            if self._chance.random() < 0.08
            else before + self._wrap("".join(columns)) + footer
        )
        page = parse_blocks(
            self._chance.choice(["", "<html><body>", "<html><body>"]) + self._wrap(body)
        )
        labels = np.array([MAIN_CONTENT_MARKER in text for text in page.texts], bool)
        page.texts = [text.replace(MAIN_CONTENT_MARKER, "") for text in page.texts]
        return page, labels

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(
            build()
            for build in self._chance.sample(builders, len(builders))
            if self._chance.random() < chance
        )

    def _several(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int, section: str = "") -> str:
        count = self._chance.randint(min_words, max_words)
        start = self._chance.randrange(len(self._words))
        words = [
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        ]
        if section in BOILERPLATE_PHRASES and self._chance.random() < 0.4:
            words[:2] = [self._chance.choice(BOILERPLATE_PHRASES[section])]
        return " ".join(words) + "." * (max_words > 12 and self._chance.random() < 0.8)

    def _leaf(self, tags: str, content: str) -> str:
        tag = self._chance.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._text(1, max_words)}</a> "

    def _wrap(self, content: str) -> str:
        for _ in range(self._chance.choice([0, 0, 1, 1, 2])):
            class_name = self._chance.choice(
                [*WRAPPER_WORDS, "main", "content", "body", "", "", ""]
            )
            tag = self._chance.choice(
                ["div"] * 6
                + ["section", "main"] * (self._markup in ("elements", "mixed"))
            )
            content = f'<{tag} class="{class_name}">{content}</{tag}>'
        return content

    def _part(self, section: str, content: str) -> str:
        tags, words = (choices.split() for choices in PAGE_SECTIONS[section])
        markup = (
            self._chance.choice(["elements", "names", "none"])
            if self._markup == "mixed"
            else self._markup
        )
        tag = self._chance.choice(
            tags if markup == "elements" and tags else ["div"] * 5 + ["section"]
        )
        class_name = self._chance.choice(
            ["", self._chance.choice(WRAPPER_WORDS), self._random_name()]
        )
        if markup != "none" and (tag not in tags or self._chance.random() < 0.3):
            class_name += f" {self._chance.choice(words)}-{self._chance.choice([''] * 7 + ['main', 'post', 'text'])}"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _random_name(self) -> str:
        return "".join(self._chance.choices(string.ascii_lowercase, k=4))

    def _article(self) -> str:
        template = self._chance.choice(PARAGRAPH_TEMPLATES)
        word_limit = self._chance.choice([15, 60, 60, 120, 200])

        def make_text(min_words: int, max_words: int) -> str:
            link = (
                f" {self._link(5)}{self._text(1, 20)}"
                if max_words > 12 and self._chance.random() < 0.2
                else ""
            )
            return MAIN_CONTENT_MARKER + self._text(min_words, max_words) + link

        def make_paragraph() -> str:
            return template.format(
                make_text(
                    1, self._chance.choice([13, word_limit, word_limit, word_limit])
                )
            )

        def make_list() -> str:
            list_tags, item_tags = self._chance.choice(
                [("ul ol", "li")] * 3 + [("dl", "dt dd")]
            )
            return self._leaf(
                list_tags,
                self._several(
                    lambda: self._leaf(item_tags, make_text(2, word_limit // 2)), 1, 5
                ),
            )

        def make_table() -> str:
            return self._leaf(
                "table",
                self._several(
                    lambda: f"<tr><td>{make_text(1, 4)}<td>{make_text(1, 8)}", 1, 4
                ),
            )

        def make_quote() -> str:
            return self._leaf(
                "blockquote", self._chance.choice([make_paragraph(), make_text(5, 40)])
            )

        def make_figure() -> str:
            return self._chance.choice(
                [
                    f"<pre>{make_text(3, 30)}</pre>",
                    f"<figure><figcaption>{make_text(3, 12)}</figure>",
                ]
            )

        def make_boilerplate() -> str:
            builders = [
                self._advert,
                self._advert,
                self._notice,
                self._form,
                self._sharing,
                self._sidebar,
                self._menu,
            ]
            return self._chance.choice(
                builders[3:] if self._markup == "none" else builders
            )()

        section_tag = self._chance.choice(["", "", "", "section", "div"])

        def make_section() -> str:
            heading = self._some(
                lambda: self._leaf("h2 h2 h3 h4", make_text(1, 8)), chance=0.3
            )
            extras = self._some(
                make_list,
                make_table,
                make_quote,
                make_figure,
                make_boilerplate,
                make_boilerplate,
                chance=0.1,
            )
            content = heading + self._several(make_paragraph, 1, 5) + extras
            return self._leaf(section_tag, content) if section_tag else content

        headline = self._some(
            lambda: self._leaf("h1 h1 h1 h2", make_text(1, 12)), chance=0.8
        )
        if self._chance.random() < 0.3:
            headline = self._part("header", headline)
        body = self._wrap(
            self._several(make_section, 1, self._chance.choice([1, 3, 6]))
        )
        footer = self._some(
            self._sharing,
            self._comments,
            self._footer,
            chance=0.1 * (self._markup != "none"),
        )
        return (
            headline + body
            if self._chance.random() < 0.1
            else self._part("article", headline + body + footer)
        )

    def _links(self, max_words: int = 3) -> str:
        if self._chance.random() < 0.4:
            return self._several(
                lambda: self._link(max_words) + self._chance.choice(["", "| "]), 2, 7
            )
        return self._leaf(
            "ul ul ol",
            self._several(lambda: self._leaf("li", self._link(max_words)), 2, 7),
        )

    def _prose(self, section: str, max_words: int) -> str:
        text = (
            self._text(2, max_words, section)
            + " "
            + self._some(self._link, chance=0.35)
        )
        return text if self._chance.random() < 0.4 else self._leaf("p p div", text)

    def _header(self) -> str:
        title = self._leaf(
            "div h1 h2 p", self._chance.choice([self._link(), self._text(1, 4)])
        )
        return self._part(
            "header",
            title
            + self._some(lambda: self._prose("header", 20), self._menu, chance=0.4),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        button = self._some(
            lambda: self._leaf("button", self._text(1, 2, "notice")), chance=0.4
        )
        return self._part("notice", self._prose("notice", 40) + button)

    def _advert(self) -> str:
        return self._part("advert", self._prose("advert", 30))

    def _sharing(self) -> str:
        return self._part("sharing", self._text(0, 3, "sharing") + " " + self._links(2))

    def _sidebar(self) -> str:
        def make_widget() -> str:
            heading = self._some(
                lambda: self._leaf("h2 h3 h4 div", self._text(1, 4)), chance=0.7
            )
            return self._wrap(
                heading
                + self._chance.choice(
                    [self._links(10), self._links(), self._prose("", 50)]
                )
            )

        return self._part("sidebar", self._several(make_widget, 1, 3))

    def _form(self) -> str:
        fields = self._several(
            lambda: self._leaf("label button option legend", self._text(1, 3, "form")),
            1,
            3,
        )
        return self._part(
            "form",
            self._leaf(
                "form", self._some(lambda: self._prose("form", 30), chance=0.6) + fields
            ),
        )

    def _comments(self) -> str:
        has_author = self._chance.random() < 0.7
        has_wrapper = self._chance.random() < 0.8
        tag = self._chance.choice(["div", "div", "li", "article"])
        max_words = self._chance.choice([20, 50, 120])
        text_tag = self._chance.choice(["p", "p", "div", "span"])

        def make_comment() -> str:
            author = self._leaf(
                "div p h4 span",
                self._chance.choice([self._link(), self._text(1, 5, "comments")]),
            )
            content = author * has_author + self._leaf(
                text_tag, self._text(3, max_words)
            )
            return (
                self._leaf(tag, content + self._link(1) * has_author * (max_words > 20))
                if has_wrapper
                else content
            )

        heading = self._some(
            lambda: self._leaf("h2 h3", self._text(1, 2, "comments")), chance=0.6
        )
        return self._part("comments", heading + self._several(make_comment, 1, 7))

    def _footer(self) -> str:
        notes = self._several(lambda: self._prose("footer", 35), 1, 2)
        return self._part("footer", self._some(self._links, chance=0.5) + notes)
