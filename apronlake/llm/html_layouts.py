"""Generate synthetic training pages for the block labeller from a crawl's vocabulary.

A sample of real pages covers few layouts, and only pages with semantic markup can be labelled.
Synthetic pages have known labels even when tags and class names are uninformative, which trains
the labeller to use position, links and neighbouring blocks.
"""

from collections.abc import Sequence
from html import escape, unescape
from random import Random

# Semantic tags and common class-name keywords for each page section.
ARTICLE = ("article main", "article body content entry main post prose story text")
BOILERPLATE = {
    "advert": ("aside", "ad ads advert advertisement banner promo sponsor sponsored"),
    "byline": ("address", "author byline date meta"),
    "comments": (
        "aside",
        "comment comments discussion feedback replies reply responses thread",
    ),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "form": ("form", "form login newsletter search signup subscribe"),
    "header": ("header", "brand head header logo masthead top topbar"),
    "links": ("nav footer", "more pager pagination related share social tags"),
    "menu": ("nav", "breadcrumb breadcrumbs crumbs links menu nav navbar navigation"),
    "notice": (
        "dialog noscript",
        "alert consent cookie cookies gdpr hidden modal notice popup",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended side sidebar widget",
    ),
}

_POST = ("article section", ARTICLE[1])
_NEUTRAL_NAMES = (
    "block box col container grid inner item layout page row site wrapper".split()
)
_PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
)
_FOOTER_PHRASES = ("©", "© 2024", "Copyright", "All rights reserved.", "Powered by", "")
_NOTICE_PHRASES = (
    "We use cookies.",
    "This site uses cookies.",
    "Subscribe now!",
    "",
    "",
)


class SyntheticLayout:
    """A random page, with its markup in ``html`` and its article block texts in ``article``."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._semantic = rng.choice((0, 0, 0.7, 1))
        self._named = rng.choice((0, 0.7, 1, 1))
        self._paragraph = rng.choices(_PARAGRAPH_TEMPLATES, (6, 1.5, 1.5, 0.5))[0]
        self.article: set[str] = set()

        before_article = self._some(
            header=0.6, menu=0.85, notice=0.3, advert=0.4, form=0.15
        )
        after_article = self._some(links=0.35, comments=0.45, advert=0.25, form=0.15)
        columns = [
            self._wrapped(self._article() + after_article),
            self._some(sidebar=0.55),
        ]
        if self._chance(0.35):
            columns.reverse()
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        main_html = self._wrapped("".join(columns))
        if self._chance(0.3 * self._semantic):
            main_html = f"<main>{main_html}</main>"
        body = before_article + main_html + self._some(footer=0.85, notice=0.2)
        if self._chance(0.06):
            body = self._prose(rng.randint(1, 4))
        elif self._chance(0.03):
            body = self._main(self._text(1, 60))
        self.html = (
            f"<html><body>{self._wrapped(body)}</body>" if self._chance(0.8) else body
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(
        self, min_words: int, max_words: int, period_probability: float = 0.9
    ) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        text = " ".join(self._random.choices(self._words, k=num_words))
        return escape(text + "." * self._chance(period_probability))

    def _main(self, text: str) -> str:
        self.article.add(unescape(text))
        return text

    def _wrapped(self, html: str) -> str:
        while self._chance(0.3):
            tag = self._random.choice(("div", "div", "div", "section"))
            html = (
                f'<{tag} class="{self._random.choice(_NEUTRAL_NAMES)}">{html}</{tag}>'
            )
        return html

    def _element(
        self, section: tuple[str, str], html: str, marked: bool = False
    ) -> str:
        tags, class_names = (choices.split() for choices in section)
        use_semantic_tag = self._chance(
            self._semantic * (1 if section == ARTICLE else 0.75)
        )
        tag = self._random.choice(
            tags if use_semantic_tag else ["div", "div", "section"]
        )
        use_semantic_class = self._chance(self._named) or (
            marked and not use_semantic_tag
        )
        class_name = self._random.choice(
            class_names if use_semantic_class else [*_NEUTRAL_NAMES, *[""] * 12]
        )
        if use_semantic_class and self._chance(0.3):
            class_name += "-" + self._random.choice(
                [*ARTICLE[1].split(), "page", "site"]
            )
        if (
            use_semantic_class
            and section == ARTICLE
            and tag == "article"
            and self._chance(0.2)
        ):
            class_name += " author"
        return f'<{tag} class="{class_name}">{self._wrapped(html)}</{tag}>'

    def _some(self, **probabilities: float) -> str:
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        if self._chance(0.4):
            self._random.shuffle(sections)
        return "".join(map(self._boilerplate, sections))

    def _boilerplate(self, section: str, marked: bool = False) -> str:
        """Generate a boilerplate section. Some mimic an article and differ only in their markup."""
        markup_probability = max(self._named, self._semantic)
        if section not in ("byline", "header") and self._chance(
            0.12 * markup_probability
        ):
            paragraphs = (
                f"<p>{self._text(10, 80)}</p>"
                for _ in range(self._random.randint(1, 3))
            )
            return self._element(
                BOILERPLATE[section], self._element(_POST, "".join(paragraphs)), True
            )
        return self._element(BOILERPLATE[section], self._content(section), marked)

    def _links(self, max_words: int) -> str:
        num_links = self._random.randint(2, 6)
        links = [f"<a>{self._text(1, max_words, 0.1)}</a>" for _ in range(num_links)]
        if self._chance(0.4):
            return self._random.choice((" ", " | ")).join(links)
        tag = self._random.choice(("ul", "ul", "ol"))
        return f"<{tag}><li>{'<li>'.join(links)}</{tag}>"

    def _content(self, section: str) -> str:
        choice = self._random.choice
        level = self._random.randint(2, 4)
        heading = f"<h{level}>{self._text(1, 3, 0)}</h{level}>" * self._chance(0.6)
        link = f" <a>{self._text(1, 3, 0)}</a>" * self._chance(0.5)
        format_line = choice(("<p>{}</p>", "{}")).format
        match section:
            case "advert":
                return format_line(self._text(2, 30) + link)
            case "byline":
                return self._text(2, 6, 0) + link
            case "comments":
                return heading + choice(("{}", "{}", "<ol><li>{}</ol>")).format(
                    self._comments()
                )
            case "footer":
                notice = format_line(f"{choice(_FOOTER_PHRASES)} {self._text(3, 30)}")
                return self._links(2) * self._chance(0.4) + notice
            case "form":
                fields = f"<label>{self._text(1, 8, 0)}</label>"
                fields += f"<button>{self._text(1, 2, 0)}</button>"
                return format_line(self._text(4, 20)) * self._chance(0.5) + fields
            case "header":
                tag = choice(("h1", "a", "div"))
                site_name = f"<{tag}>{self._text(1, 4, 0)}</{tag}>"
                return site_name + f"<p>{self._text(3, 12)}</p>" * self._chance(0.4)
            case "links":
                return heading + choice((self._links(10), self._teasers()))
            case "menu":
                return self._links(2)
            case "notice":
                button = f"<button>{self._text(1, 2, 0)}</button>" * self._chance(0.5)
                return (
                    format_line(f"{choice(_NOTICE_PHRASES)} {self._text(6, 45)}{link}")
                    + button
                )
        about = f"<p>{self._text(8, 70)}</p>"
        return heading + choice(
            (about, self._links(10), about + self._links(10), self._teasers())
        )

    def _teasers(self) -> str:
        tag = self._random.choice(("article", "div", "li"))
        return "".join(
            f"<{tag}><h3><a>{self._text(2, 10, 0.1)}</a></h3><p>{self._text(8, 40)}</p></{tag}>"
            for _ in range(self._random.randint(1, 4))
        )

    def _comments(self) -> str:
        class_name = "comment" * self._chance(self._named)
        tag = self._random.choice(
            ("div", "div", "li", "article" if class_name else "div")
        )
        body_tag = self._random.choice(("p", "p", "div"))
        body_class = self._random.choice(("body", "content", "text", "", "")) * bool(
            class_name
        )
        author_template = self._random.choice(
            ("<div><a>{}</a> 12:30</div>", "<b>{}</b>", "<h4>{}</h4>")
        )
        show_author = not class_name or self._chance(0.5)
        reply_link = "<a>Reply</a>" * self._chance(0.4)
        return "".join(
            f'<{tag} class="{class_name}">{author_template.format(self._text(1, 3, 0)) * show_author}'
            f'<{body_tag} class="{body_class}">{self._text(4, 80)}</{body_tag}>{reply_link}</{tag}>'
            for _ in range(self._random.randint(1, 5))
        )

    def _article(self) -> str:
        tag = self._random.choices(("h1", "h2", "div"), (7, 2, 1))[0]
        title = f"<{tag}>{self._main(self._text(1, 14, 0.2))}</{tag}>" * self._chance(
            0.85
        )
        if self._chance(0.15):
            title += self._boilerplate("byline", marked=True)
        body = self._wrapped(self._prose(round(20 ** self._random.random())))
        while self._chance(0.3):
            section = self._random.choice(
                ("advert", "advert", "form", "links", "notice", "sidebar")
            )
            body += self._boilerplate(section, marked=section not in ("form", "links"))
            body += self._wrapped(self._prose(self._random.randint(1, 4)))
        if self._chance(0.25):
            body = self._element(_POST, body)
        if self._chance(0.25):
            body += self._boilerplate(
                self._random.choice(("comments", "footer", "links")), True
            )
        if self._chance(0.25 * self._semantic):
            class_name = self._random.choice(ARTICLE[1].split()) + "-header"
            title = f'<header class="{class_name * self._chance(self._named)}">{title}</header>'
        return self._element(ARTICLE, title + body)

    def _prose(self, num_blocks: int) -> str:
        return "".join(self._prose_block() for _ in range(num_blocks))

    def _prose_block(self) -> str:
        if self._chance(0.07):
            outer_tag, item_tag = self._random.choice(
                (("ul", "li"), ("ol", "li"), ("table", "td"))
            )
            items = (
                self._main(self._text(1, 20, 0.5))
                for _ in range(self._random.randint(2, 4))
            )
            return f"<{outer_tag}>{''.join(f'<{item_tag}>{item}' for item in items)}</{outer_tag}>"
        if self._chance(0.15):
            tag = self._random.choice(
                ("h2", "h2", "h3", "h4", "blockquote", "pre", "figcaption")
            )
            text = self._text(1, 9, 0.1) if tag[0] == "h" else self._text(3, 50)
            return f"<{tag}>{self._main(text)}</{tag}>"
        text = self._text(1, 15) if self._chance(0.25) else self._text(10, 120)
        if self._chance(0.15):
            link_text = self._text(1, 5, 0)
            trailing_text = self._text(2, 30)
            self._main(f"{text} {link_text} {trailing_text}")
            return self._paragraph.format(f"{text} <a>{link_text}</a> {trailing_text}")
        emphasis = self._random.choice(
            ("<b>", "<em>", "<span>", "<strong>")
        ) * self._chance(0.1)
        return self._paragraph.format(emphasis + self._main(text))
