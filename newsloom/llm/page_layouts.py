"""Synthetic labelled pages for bootstrapping: placeholder text in common layouts, with known main text.

Like real sites, the pages vary in their use of semantic elements and descriptive class names, the
order and nesting of sections, and the length of the article relative to the boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

# Maps each page section to its semantic HTML element and the class names commonly used for it.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu nav navbar main-nav main-menu breadcrumbs pagination"),
    "header": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer site-footer colophon copyright"),
    "sidebar": ("aside", "sidebar side-col widget related-posts related-content rail"),
    "notice": ("div", "cookie-banner consent notice alert disclaimer"),
    "advert": ("div", "ad ad-slot advert sponsored-content promo article-ad"),
    "form": ("form", "newsletter subscribe search signup"),
    "comments": ("section", "comments comment-list discussion post-comments"),
    "comment": ("article", "comment reply item"),
    "byline": ("footer", "byline post-meta entry-footer share-links tags"),
    "teaser": ("article", "teaser card post story"),
    "heading": ("header", "entry-header article-head headline"),
    "article": ("article", "post entry story article content"),
    "body": ("div", "entry-content article-body post-text inner"),
    "main": ("main", "main content main-content primary"),
    "wrapper": ("div", "wrapper container page row has-sidebar site-content"),
}


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and expected main text."""
    rng = Random(seed)
    return [_SyntheticSite(rng).page() for _ in range(count)]


class _SyntheticSite:
    def __init__(self, rng: Random):
        self._random = rng
        self._in_a_table = self._chance(0.08)
        self._semantic = 0 if self._in_a_table else rng.choice([0, 0, 0.6, 1, 1])
        self._named = rng.choice([0, 0.6, 1, 1])
        self._clutter = rng.uniform(0.15, 0.8)
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        nest_comments = self._chance(0.25)
        column = self._some(self._advert, self._menu, self._notice) + self._article(
            nest_comments
        )
        column += self._some(self._advert, self._sidebar, self._form, self._byline)
        column += "" if nest_comments else self._some(self._comments)
        columns = [self._perhaps(0.5, "main", column), self._some(self._sidebar)]
        self._random.shuffle(columns)
        middle = self._perhaps(0.4, "wrapper", "".join(columns))
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(self._menu, self._notice) + self._footer() * self._chance(
            0.85
        )
        body = self._perhaps(0.4, "wrapper", top + middle + bottom)
        if self._in_a_table:
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        if self._chance(0.04):
            body = f"<form><input type=hidden>{body}</form>"
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main_text)

    def _article(self, nest_comments: bool) -> str:
        level = self._random.choice([1, 1, 1, 2])
        title = (
            f"<h{level}>{self._kept(1, 12)}</h{level}>" if self._chance(0.85) else ""
        )
        if title and self._chance(0.2):
            title = self._part("heading", title + self._some(self._byline))
        sections = [
            self._section() for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        ]
        if len(sections) > 1 and self._chance(0.6):
            sections = [
                self._part("body", html) + self._some(self._advert) for html in sections
            ]
        body = self._perhaps(0.3, "body", "".join(sections)) + self._some(self._byline)
        body += self._comments() if nest_comments else ""
        if self._chance(0.1):
            return title + self._part("article", body)
        return self._perhaps(0.4 if self._in_a_table else 0.94, "article", title + body)

    def _section(self) -> str:
        max_words = self._random.choice([3, 25, 60, 60, 150, 600])
        tag = "div" if self._chance(0.1) else "p"
        blocks = []
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 9])):
            blocks.append(f"<{tag}>{self._kept(1, max_words, links=0.2)}</{tag}>")
            if self._chance(0.25):
                blocks.append(self._feature())
            if self._chance(0.2 * self._clutter):
                build_boilerplate = self._random.choice(
                    [self._inline_advert, self._form, self._sidebar]
                )
                blocks.append(build_boilerplate())
        return "".join(blocks)

    def _feature(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        outer, inner, count, max_words = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("{}", "<pre>{}</pre>", 1, 40),
                ("{}<hr>", "{}", 1, 40),
                ("<ul>{}</ul>", "<li>{}</li>", 4, 14),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 40),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 14),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4, 4),
            ]
        )
        blocks = (
            inner.format(self._kept(1, max_words, links=0.1)) for _ in range(count)
        )
        return outer.format("".join(blocks))

    def _menu(self) -> str:
        return self._perhaps(0.85, "menu", self._links(3))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p"])
        site_name = f"<{tag}>{self._link(3) if self._chance(0.5) else self._words(1, 4)}</{tag}>"
        extras = self._some(self._menu, self._form, lambda: self._prose(12))
        return self._part("header", site_name + extras)

    def _footer(self) -> str:
        lines = (
            self._some(self._menu, self._prose, lambda: self._link(2)) + self._prose()
        )
        return self._perhaps(0.4 if self._in_a_table else 1, "footer", lines)

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            heading = f"<h3>{self._link(9)}</h3>"
            return "".join(
                self._part("teaser", heading + self._prose()) for _ in range(3)
            )

        content = self._random.choice([build_teasers, lambda: self._links(10)])()
        about = self._some(lambda: self._prose(70))
        if about and self._semantic + self._named >= 1 and self._chance(0.4):
            return self._part("sidebar", about, marked=True)
        return self._part("sidebar", f"<h3>{self._words(1, 3)}</h3>{about}{content}")

    def _notice(self) -> str:
        action = self._random.choice(["", "<button>OK</button>", self._link(2)])
        return self._part("notice", self._prose(50) + action)

    def _advert(self) -> str:
        return self._part("advert", self._prose(25) + self._link(4) * self._chance(0.4))

    def _inline_advert(self) -> str:
        section = self._random.choice(["advert", "advert", "notice"])
        return self._part(
            section, self._prose() + self._link(4) * self._chance(0.4), marked=True
        )

    def _form(self) -> str:
        return self._part("form", f"{self._prose(25)}<input><button>OK</button>")

    def _byline(self) -> str:
        line = f"{self._words(1, 3)} {self._link(3) * self._random.randint(0, 4)}"
        return self._part("byline", line, marked="<a" not in line)

    def _comments(self) -> str:
        max_words = self._random.choice([20, 60, 150])
        author_template = self._random.choice(
            ["<div>{}</div>", "<h4>{}</h4>", "<b>{}</b> ", ""]
        )
        has_links = self._chance(0.6)
        thread = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.7)
        for _ in range(self._random.randint(1, 6)):
            author = author_template.format(
                self._link(2) if has_links else self._words(1, 2)
            )
            reply = f"<div>{self._link(1)}</div>" * has_links
            thread += self._perhaps(
                0.9, "comment", author + self._prose(max_words) + reply
            )
        return self._part(
            "comments", thread + self._some(self._form), marked=not author_template
        )

    def _part(self, section: str, inner_html: str, marked: bool = False) -> str:
        """Wrap a section in the site's markup style.

        ``marked`` forces a descriptive class name on generic tags, for sections that cannot be
        identified from their content alone.
        """
        semantic_tag, class_names = _PAGE_SECTIONS[section]
        tag = semantic_tag if self._chance(self._semantic) else "div"
        is_descriptive = (
            self._chance(self._named) or marked and tag in ("div", "section")
        )
        class_name = self._random.choice(class_names.split()) if is_descriptive else "x"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _perhaps(self, probability: float, section: str, inner_html: str) -> str:
        return (
            self._part(section, inner_html) if self._chance(probability) else inner_html
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(self._clutter))

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _prose(self, max_words: int = 30) -> str:
        return self._random.choice(["<p>{}</p>", "{} "]).format(
            self._words(1, max_words)
        )

    def _kept(self, min_words: int, max_words: int, links: float = 0) -> str:
        """Record a main-text block and return its HTML. A numeric suffix makes each block unique."""
        text = f"{self._words(min_words, max_words)}{len(self._main_text)}"
        self._main_text.append(text)
        link_length = self._random.randint(1, 40) if self._chance(links) else 0
        return f'<a href="/">{text[:link_length]}</a>{text[link_length:]}'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self._random.randint(min_words, max_words))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
