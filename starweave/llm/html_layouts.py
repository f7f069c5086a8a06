"""Generate labelled training pages by placing the words of a real page in a random site layout.

Labels derived from crawled markup only cover pages that need no model. Synthetic layouts add the
hard cases: sections with only a class name or no hint at all, wrappers with misleading class
names, adverts in mid-article, and reader comments that are as long as the article.
"""

import random
from html import escape

from starweave.llm.html_blocks import HINT_WORDS, Block, Element, parse_blocks

# Private-use character that prefixes each main text block. Removed once labels are extracted.
MAIN_TEXT_MARKER = "\ue000"

# Semantic HTML tags for each kind of page section.
SEMANTIC_TAGS = {
    "story": ("article", "article", "main"),
    "links": ("nav",),
    "masthead": ("header",),
    "imprint": ("footer",),
    "sidebar": ("aside",),
    "signup": ("form",),
}

PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<div class=text><p>{}</p></div>",
    "<section><p>{}</p></section>",
)

BOILERPLATE_PHRASES = {
    "links": ("Home", "About us", "Contact", "News", "Log in", "Read more", "Next"),
    "imprint": (
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Copyright ©",
    ),
    "sidebar": ("Related articles", "Most read", "You may also like", "Archives"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now!"),
    "signup": ("Subscribe to our newsletter", "Your email", "Search", "Leave a reply"),
    "comments": ("Comments", "Reply", "says:", "2 days ago"),
    "credits": ("Share this", "Posted by", "Tags:"),
}


def extract_layout_words(blocks: list[Block]) -> list[str]:
    """Return the words of a page that are usable in a layout, or default words if it has none."""
    words = (word for block in blocks for word in block.text.split())
    return [
        word for word in words if len(word) < 40 and MAIN_TEXT_MARKER not in word
    ] or list(HINT_WORDS)


def generate_labelled_layout(
    words: list[str], seed: str
) -> tuple[list[Block], list[Element], list[int]]:
    """Generate a random page and return its blocks, elements and labels (1 for main text)."""
    blocks, elements = parse_blocks(_LayoutGenerator(words, random.Random(seed)).page())
    labels = [int(MAIN_TEXT_MARKER in block.text) for block in blocks]
    for block in blocks:
        block.text = block.text.replace(MAIN_TEXT_MARKER, "")
    return blocks, elements, labels


class _LayoutGenerator:
    """HTML generator with a per-site semantic tag rate, class hint rate and paragraph template."""

    def __init__(self, words: list[str], rng: random.Random):
        self.words, self.draw = words, rng
        self.semantic = rng.choice([0, 0.5, 1])
        self.named = rng.choice([0, 0, 0.8, 1, 1])
        self.paragraph_frame = rng.choices(PARAGRAPH_TEMPLATES, [14, 2, 2, 1, 1])[0]

    def page(self) -> str:
        content = self.some(self.menu, self.advert, chance=0.2) + self.story()
        content += self.some(
            self.credits, self.advert, self.sidebar, self.signup, chance=0.2
        )
        content += self.some(self.comments, chance=0.5)
        columns = [self.wrapped(content), self.some(self.sidebar, chance=0.6)]
        self.draw.shuffle(columns)
        header = self.some(self.masthead, self.menu, chance=0.7)
        header += self.some(self.notice, self.advert, chance=0.3)
        footer = self.some(self.signup, self.advert, chance=0.15)
        footer += self.some(self.imprint, chance=0.85) + self.some(
            self.notice, chance=0.15
        )
        body = header + self.wrapped("".join(columns)) + footer
        if self.chance(0.12):
            rows = [[header], [self.some(self.menu), *columns], [footer]]
            body = "".join("<tr>" + "".join(map(self.cell, row)) for row in rows)
            body = f"<table>{body}</table>"
        misleading = f'<div class="has-{self.hint(self.draw.choice(list(HINT_WORDS)))}">{body}</div>'
        boilerplate = "".join(
            self.named_part(kind) for kind in ("links", "advert", "imprint")
        )
        variants = [
            body,
            misleading,
            f"<form>{body}</form>",
            self.flat_page(),
            boilerplate,
        ]
        return self.draw.choices(variants, [76, 5, 3, 13, 3])[0]

    def flat_page(self) -> str:
        """Generate a page with an unwrapped article, either alone or between other sections."""
        title = f"<h1>{MAIN_TEXT_MARKER}{self.phrase(1, 12)}</h1>" * self.chance(0.7)
        hr_footer = (
            f"<hr><p>{self.links(2) * self.chance(0.5)}<p>{self.line('imprint', 15)}"
        )
        sections = self.some(self.masthead, self.menu), self.some(
            self.sidebar, self.imprint
        )
        variants = [("", ""), (f"<p>{self.links(2)}</p><hr>", hr_footer), sections]
        header, footer = self.draw.choice(variants)
        return header + title + self.story_blocks() + footer

    def cell(self, content: str) -> str:
        """Generate a layout table cell, often replacing the content's opening div with the td."""
        if MAIN_TEXT_MARKER not in content and self.chance(0.3):
            return f"<td>{self.line('imprint', 25)}</td>"
        if content.startswith("<div") and self.chance(0.6):
            return f"<td{content.removeprefix('<div')}</td>"
        return f"<td>{content}</td>"

    def story(self) -> str:
        title = (
            f"<h1>{MAIN_TEXT_MARKER}{self.phrase(1, 12)}</h1>"
            if self.chance(0.85)
            else ""
        )
        if self.chance(0.05):
            title = f"<div>{MAIN_TEXT_MARKER}{self.phrase(2, 12)}</div>"
        elif title and self.chance(0.25):
            title = self.part("masthead", title + self.some(self.byline, chance=0.5))
        else:
            title += self.some(self.byline, chance=0.15)
        body = self.story_blocks()
        if self.chance(0.15):
            tag = self.draw.choice(["section", "div"])
            body = "".join(
                f"<{tag}>{self.story_blocks()}</{tag}>" for _ in self.times(2, 3)
            )
        if self.chance(0.35):
            body = self.part("story", body, semantic=0)
        footer_kinds = ("credits", "imprint", "sidebar", "signup")
        footer = "".join(
            self.named_part(kind) for kind in footer_kinds if self.chance(0.12)
        )
        if self.chance(0.15):
            footer += self.comments(named=1)
        if self.chance(0.1):
            return title + self.part("story", body + footer)
        return self.part("story", title + body + footer)

    def story_blocks(self) -> str:
        builders = [
            self.paragraph,
            self.subheading,
            self.listing,
            self.quote,
            self.interruption,
        ]
        n_blocks = self.draw.choice([0, 0, 1, 2, 3, 5, 8, 12, 20])
        if self.chance(0.06):
            return "<br><br>".join(self.prose() for _ in range(n_blocks + 1))
        selected = self.draw.choices(builders, [20, 3, 2, 2, 2], k=n_blocks)
        build_first = self.draw.choices(
            [self.paragraph, self.subheading, self.prose], [8, 1, 1]
        )[0]
        return build_first() + "".join(build() for build in selected)

    def paragraph(self) -> str:
        template = (
            self.paragraph_frame
            if self.chance(0.97)
            else self.draw.choice(PARAGRAPH_TEMPLATES)
        )
        return "<hr>" * self.chance(0.01) + template.format(self.prose())

    def subheading(self) -> str:
        return (
            "<hr>" * self.chance(0.15)
            + f"<h2>{MAIN_TEXT_MARKER}{self.phrase(1, 8)}</h2>"
        )

    def listing(self) -> str:
        outer_tag, item_tag = self.draw.choice(
            [("ul", "li"), ("ol", "li"), ("table", "td")]
        )
        items = (f"<{item_tag}>{self.prose(20)}</{item_tag}>" for _ in self.times(2, 6))
        return f"<{outer_tag}>{'<tr>' * (outer_tag == 'table')}{''.join(items)}</{outer_tag}>"

    def quote(self) -> str:
        templates = [
            "<blockquote>{}</blockquote>",
            "<blockquote><p>{}</blockquote>",
            "<pre>{}</pre>",
        ]
        return self.draw.choice([*templates, "<figure><figcaption>{}</figure>"]).format(
            self.prose(40)
        )

    def interruption(self) -> str:
        kinds = ["advert", "advert", "sidebar", "signup", "notice", "links", "unseen"]
        return self.named_part(self.draw.choice(kinds))

    def byline(self) -> str:
        return self.part("credits", self.line("credits", 4), named=1, tags=("p", "div"))

    def masthead(self) -> str:
        tag = self.draw.choice(["div", "div", "p", "h1", "h2"])
        site_name = self.link(3) if self.chance(0.6) else self.phrase(1, 3)
        slogan = f"<p>{self.phrase(3, 10)}</p>" * self.chance(0.4)
        return self.part(
            "masthead", f"<{tag}>{site_name}</{tag}>{slogan}{self.some(self.menu)}"
        )

    def menu(self) -> str:
        return self.part("links", self.links(2))

    def advert(self) -> str:
        return self.part("advert", self.lines("advert"))

    def notice(self) -> str:
        return self.part("notice", self.lines("notice") + self.some(self.button))

    def signup(self) -> str:
        return self.part("signup", self.lines("signup") + self.button())

    def credits(self) -> str:
        return self.part("credits", self.line("credits", 3) + self.links(2))

    def imprint(self) -> str:
        return self.part(
            "imprint", self.links(3) * self.chance(0.4) + self.lines("imprint")
        )

    def sidebar(self) -> str:
        def build_widget() -> str:
            content = (
                self.links(8) if self.chance(0.65) else f"<p>{self.phrase(8, 60)}</p>"
            )
            if self.chance(0.15):
                content = f"<article><h4>{self.link(8)}</h4><p>{self.phrase(8, 40)}</p></article>"
            return self.wrapped(
                f"<h3>{self.line('sidebar', 3)}</h3>" * self.chance(0.8) + content
            )

        return self.part("sidebar", "".join(build_widget() for _ in self.times(1, 3)))

    def comments(self, named: float | None = None) -> str:
        template = self.draw.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>"]
        )
        if self.chance(self.named / 2):
            template = self.part(
                "comments", "{}", named=1, tags=("div", "li", "article")
            )
        author = self.draw.choice(
            ["<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<p><a>{}</a>", ""]
        )
        body = self.draw.choice(
            ["<p>{}</p>", "<p>{}</p>", self.part("story", "<p>{}", semantic=0)]
        )
        reply = "<a>Reply</a>" * self.chance(0.4)
        posts = "".join(
            template.format(
                author.format(self.line("comments", 3))
                + body.format(self.phrase(3, 90))
                + reply
            )
            for _ in self.times(1, 7)
        )
        heading = f"<h3>{self.line('comments', 2)}</h3>" * self.chance(0.7)
        return self.part(
            "comments", heading + posts + self.some(self.signup, chance=0.3), named
        )

    def named_part(self, kind: str) -> str:
        """Generate a section with the class hint or tag needed to distinguish it from main text."""
        if self.chance(0.3):
            return self.part(kind, self.line(kind, 25), named=1, tags=("p", "div"))
        return self.part(
            kind, self.links(6) if self.chance(0.3) else self.lines(kind), named=1
        )

    def part(
        self,
        kind: str,
        content: str,
        named: float | None = None,
        semantic: float | None = None,
        tags: tuple[str, ...] = ("div", "div", "div", "section"),
    ) -> str:
        has_hint = self.chance(self.named if named is None else named)
        tag = self.draw.choice(tags)
        if kind in SEMANTIC_TAGS and self.chance(
            self.semantic if semantic is None else semantic
        ):
            has_hint = has_hint and self.chance(0.3)
            tag = self.draw.choice(SEMANTIC_TAGS[kind])
        classes = [self.hint(kind)] * has_hint + [self.hint("story")] * (
            has_hint * self.chance(0.1)
        )
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        variants = [
            content,
            f"<div>{content}</div>",
            self.part("story", content, semantic=0),
        ]
        return self.draw.choices(
            [*variants, f"<main>{content}</main>"], [5, 2, 1, self.semantic]
        )[0]

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in self.times(1, 7)]
        if self.chance(0.7):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.draw.choice([" ", " | ", " › "]).join(links)

    def link(self, max_words: int) -> str:
        return f"<a>{self.line('links', max_words)}</a>"

    def button(self) -> str:
        return f"<button>{self.phrase(1, 2)}</button>"

    def lines(self, kind: str) -> str:
        templates = [
            "{}",
            "{}",
            "<p>{}</p>",
            "<p>{}</p>",
            "<a>{}</a>",
            "<div>{}</div>",
            "<h3>{}</h3>",
        ]
        selected = self.draw.choices(templates, k=self.draw.choice([1, 1, 2]))
        return "".join(template.format(self.line(kind, 40)) for template in selected)

    def line(self, kind: str, max_words: int) -> str:
        if kind in BOILERPLATE_PHRASES and self.chance(0.3):
            return f"{self.draw.choice(BOILERPLATE_PHRASES[kind])} {self.phrase(0, max_words // 3)}"
        return self.phrase(1, max_words)

    def prose(self, max_words: int | None = None) -> str:
        text = self.phrase(1, max_words or self.draw.choice([4, 30, 80, 80, 200]))
        if self.chance(0.15):
            text += f" <a>{self.phrase(1, 4)}</a> {self.phrase(0, 20)}"
        return MAIN_TEXT_MARKER + text

    def phrase(self, min_words: int, max_words: int) -> str:
        words = self.draw.choices(self.words, k=self.draw.randint(min_words, max_words))
        return escape(" ".join(words)) + "." * (max_words > 3 and self.chance(0.6))

    def hint(self, kind: str) -> str:
        return self.draw.choice(HINT_WORDS[kind].split())

    def some(self, *builders, chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self.chance(chance))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.draw.randint(min_count, max_count))

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
