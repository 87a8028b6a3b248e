"""Generate synthetic web pages with known main text, covering a wide range of common layouts.

These pages are training data for the general content model. Their text is filler, and each page
marks its sections with semantic tags, class names, both or neither.
"""

from random import Random

# The semantic HTML tag, if any, and typical class names for each page section.
PAGE_SECTIONS = {
    "article": (
        "article",
        ("post", "entry", "story", "content", "article-body", "main-content"),
    ),
    "main": ("main", ("main", "content", "primary", "page-content")),
    "body": (None, ("entry-content", "post-body", "text", "prose")),
    "lead": ("header", ("entry-header", "post-head", "headline")),
    "header": ("header", ("header", "site-header", "masthead", "topbar")),
    "menu": (
        "nav",
        ("nav", "menu", "main-menu", "navbar", "breadcrumbs", "pagination"),
    ),
    "footer": (
        "footer",
        ("footer", "site-footer", "copyright", "legal", "post-footer"),
    ),
    "sidebar": ("aside", ("sidebar", "widget-area", "side", "right-rail")),
    "notice": (
        None,
        ("cookie-banner", "notice", "consent", "alert", "modal", "disclaimer-text"),
    ),
    "advert": (
        None,
        ("ad", "ads", "advert", "sponsored-content", "promo", "ad-slot", "banner"),
    ),
    "form": ("form", ("newsletter", "search", "signup", "subscribe-box")),
    "comments": (
        None,
        ("comments", "comment-list", "discussion", "responses", "post-comments"),
    ),
    "comment": (None, ("comment", "comment-body", "reply", "item")),
    "extras": (
        None,
        ("related", "related-posts", "share", "social", "tags", "recommended"),
    ),
    "byline": (None, ("byline", "post-meta", "meta")),
    "wrapper": (
        None,
        ("wrapper", "container", "page", "row", "has-sidebar", "content-side-wrap"),
    ),
}
NESTED_INSETS = (
    ("ul", "li"),
    ("tr", "td"),
    ("blockquote", "p"),
    ("figure", "figcaption"),
)
FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do eiusmod tempor ut labore et magna aliqua".split()
BOILERPLATE_NOTICES = (
    "We use cookies to improve this site.",
    "Subscribe to our newsletter.",
    "By continuing you accept our privacy policy.",
)
# Article text can contain the same keywords as a boilerplate notice.
BOILERPLATE_LOOKALIKES = (
    "privacy matters.",
    "with some rights reserved.",
    "no comments.",
    "a cookie recipe",
)
# Section headings, which also become element IDs, can contain boilerplate keywords too.
TOPICS = (
    "Discussion",
    "Privacy",
    "Legal history",
    "Head injuries",
    "Social life",
    "Feedback",
)


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and ground-truth main text."""
    generator = _PageGenerator(seed)
    return generator.render(), "\n\n".join(generator.blocks)


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.blocks: list[str] = []
        self.tagged, self.named = self.choice(
            [(1, 1), (1, 1), (0, 1), (0.6, 0.6), (1, 0), (0, 0)]
        )
        self.wordiness = self.choice([4, 12, 40, 90, 200])
        self.stops = self.choice([0.0, 0.7, 1.0, 1.0])

    def render(self) -> str:
        body = self.choices([self.boxes, self.table, self.bare], [78, 7, 15])[0]()
        if self.chance(0.2):
            body = (
                self.part("wrapper", body)
                if self.chance(0.8)
                else f"<form>{body}</form>"
            )
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"

    def bare(self) -> str:
        article = self.article(boxed=0.5, plain=0.6)
        article = self.part("main", article) if self.chance(0.3) else article
        return self.some((self.menu, 0.25)) + article + self.some((self.footer, 0.25))

    def table(self) -> str:
        rows = [
            [self.choice([self.link, self.links, self.header])()] * self.chance(0.7),
            [self.links(), self.article(boxed=0.3), self.some((self.sidebar, 0.4))],
            [self.choice([self.footer(), f"&copy; {self.words(2, 8)}"])]
            * self.chance(0.7),
        ]
        return (
            f"<table>{''.join('<td>'.join(['<tr>', *cells]) for cells in rows)}</table>"
        )

    def boxes(self) -> str:
        top = self.some(
            (self.notice, 0.3), (self.header, 0.5), (self.menu, 0.7), (self.ad, 0.4)
        )
        left = self.some((self.sidebar, 0.25))
        middle = self.some((self.menu, 0.15), (self.ad, 0.15)) + self.article()
        middle += self.some((self.extras, 0.3), (self.comments, 0.45), (self.form, 0.2))
        if self.chance(0.45):
            middle = self.part("main", middle)
        right = self.some((self.sidebar, 0.4), (self.ad, 0.2))
        columns = left + middle + right
        if self.chance(0.3):
            columns = self.part("wrapper", columns)
        return top + columns + self.some((self.footer, 0.85), (self.notice, 0.15))

    def article(self, boxed: float = 0.88, plain: float = 0.12) -> str:
        if self.chance(0.05):
            return ""
        if self.chance(plain):
            text = self.plain_text()
            return self.part("article", text) if self.chance(boxed) else text
        header = ""
        if self.chance(0.88):
            header = self.kept(self.choice(["h1"] * 5 + ["h2"]), self.words(1, 10))
            header += (
                self.part("byline", f"By {self.link()}", True)
                if self.chance(0.2)
                else ""
            )
            header = self.part("lead", header) if self.chance(0.15) else header
        tag = self.choice(["p"] * 12 + ["div"])
        sections = [self.passage(tag) for _ in range(self.choice([1, 1, 1, 2, 3]))]
        if self.chance(0.2):
            wrapper_tag = self.choice(["section", "div"])
            sections = [
                f"<{wrapper_tag}>{section}</{wrapper_tag}>" for section in sections
            ]
        sections += [self.topic(tag) for _ in range(self.choice([0] * 7 + [1, 2]))]
        body = "".join(sections)
        body = self.part("body", body) if self.chance(0.25) else body
        if self.named == 1:
            body += self.some(
                (self.extras, 0.2), (self.footer, 0.1), (self.comments, 0.15)
            )
        return (
            self.part("article", header + body) if self.chance(boxed) else header + body
        )

    def plain_text(self) -> str:
        """Generate an article that is a single paragraph, or text separated only by line breaks."""
        title = self.kept("h1", self.words(1, 10)) if self.chance(0.25) else ""
        lines = [
            self.prose(8, 20 + self.wordiness, self.stops)
            for _ in range(self.randint(1, 6))
        ]
        if self.chance(0.3):
            return title + self.kept("p", lines[0])
        separate_blocks = self.chance(0.5)
        self.blocks += lines if separate_blocks else [" ".join(lines)]
        return title + ("<br><br>" if separate_blocks else "<br>").join(lines)

    def topic(self, tag: str) -> str:
        heading = self.choice(TOPICS)
        id_attr = f'id="{heading.lower().replace(" ", "-")}"'
        self.blocks.append(heading)
        if wrapper_tag := self.choice(["section", "section", "div", ""]):
            return f"<{wrapper_tag} {id_attr}><h2>{heading}</h2>{self.passage(tag)}</{wrapper_tag}>"
        return f"<h2 {id_attr}>{heading}</h2>{self.passage(tag)}"

    def passage(self, tag: str) -> str:
        html = self.kept("h2", self.words(1, 7)) if self.chance(0.3) else ""
        for _ in range(self.choice([1, 1, 2, 3, 5, 8])):
            html += self.kept(tag, self.prose(1, self.wordiness, self.stops))
            if self.chance(0.08):
                html += self.kept(
                    tag,
                    f"{self.words(0, 5)} {self.choice(BOILERPLATE_LOOKALIKES)}".strip(),
                )
            if self.chance(0.15):
                html += self.inset()
            elif self.chance(0.1):
                role = self.choice(
                    ["advert", "advert", "notice", "sidebar", "extras", "menu"]
                )
                html += (
                    self.part(role, self.blurb(), True)
                    if self.chance(0.8)
                    else self.form()
                )
        return html

    def inset(self) -> str:
        outer_tag, inner_tag = self.choice(NESTED_INSETS)
        if self.chance(0.25):
            return self.kept(
                self.choice(["blockquote", "pre", "h3"]), self.prose(2, 25, 0.5)
            )
        items = "".join(
            self.kept(inner_tag, self.prose(1, 12, 0.3))
            for _ in range(self.randint(1, 4))
        )
        html = f"<{outer_tag}>{items}</{outer_tag}>"
        return f"<table>{html}</table>" if outer_tag == "tr" else html

    def kept(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        words = text.split()
        if self.chance(0.15):
            start = self.randrange(len(words))
            words[start : start + 4] = [
                f'<a href="/x">{" ".join(words[start : start + 4])}</a>'
            ]
        if tag == "p" and self.chance(0.04):
            inline_ad = f'<span class="sponsored">{self.prose(2, 12)}</span>'
            words.insert(self.randint(0, len(words)), inline_ad)
        if tag == "p" and self.chance(0.05):
            return f"<hr>{' '.join(words)}<hr>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        tag = self.choice(["h1", "div", "h2"])
        site_name = (
            f"<{tag}>{self.link() if self.chance(0.5) else self.words(1, 3)}</{tag}>"
        )
        tagline = f"<p>{self.prose(3, 14, 0.5)}</p>" if self.chance(0.4) else ""
        return self.part(
            "header",
            site_name + tagline + self.some((self.menu, 0.4), (self.form, 0.15)),
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def footer(self) -> str:
        text = f"&copy; {self.words(1, 3)} &middot; {self.prose(1, 25)}"
        text = self.choice([text, f"<p>{text}</p>", self.blurb()])
        return self.part("footer", text + self.some((self.links, 0.4)))

    def sidebar(self) -> str:
        widgets = (
            f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.7) + builder()
            for builder in self.choices([self.links, self.blurb], k=self.randint(1, 2))
        )
        return self.part("sidebar", "".join(widgets))

    def notice(self) -> str:
        text = (
            self.choice(BOILERPLATE_NOTICES) * self.chance(0.7)
            + " "
            + self.prose(2, 20)
        )
        text += self.choice(["", " <button>OK</button>", " " + self.link()])
        return self.part("notice", f"<p>{text}</p>" if self.chance(0.5) else text)

    def ad(self) -> str:
        return self.part(
            "advert", "<span>Advertisement</span> " * self.chance(0.2) + self.blurb()
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 2)}</label><input><button>{self.words(1, 2)}</button>"
        return self.part("form", self.some((self.blurb, 0.7)) + fields)

    def extras(self) -> str:
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.6)
        tag = self.choice(["article", "div"])
        teaser = f"<{tag}><h4>{self.link()}</h4><p>{self.prose(5, 20)}</p></{tag}>"
        return self.part(
            "extras", heading + (self.links() if self.chance(0.7) else teaser * 2)
        )

    def comments(self) -> str:
        tag = self.choice(["", "", "article", "li", "p"])
        max_words = self.choice([15, 40, 120])
        show_author = self.chance(0.7)

        def render_comment() -> str:
            if tag == "p":
                return f"<p>{self.prose(3, max_words)}</p>"
            author = self.choice(
                [self.link(), self.words(1, 2), f"{self.words(1, 2)} wrote:"]
            )
            html = (
                f"<div>{author}</div>" * show_author
                + f"<p>{self.prose(3, max_words)}</p>"
            )
            html += '<a href="#r">Reply</a>' * self.chance(0.3)
            return f"<{tag}>{html}</{tag}>" if tag else self.part("comment", html)

        thread = "".join(render_comment() for _ in range(self.randint(1, 5)))
        heading = (
            f"<h3>{self.choice(['Comments', self.words(1, 2)])}</h3>" * self.chance(0.6)
        )
        html = heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        return self.part("comments", html + self.some((self.form, 0.3)))

    def part(self, role: str, inner_html: str, force_marker: bool = False) -> str:
        tag, names = PAGE_SECTIONS[role]
        use_tag = tag and self.chance(self.tagged)
        use_name = (
            self.chance(self.named * 0.4)
            if use_tag
            else force_marker or self.chance(self.named)
        )
        name = self.choice(names) if use_name else f"c{self.randrange(99)}"
        if use_name and not use_tag and role != "comment" and self.chance(0.08):
            return self.inline_part(name, inner_html)
        if not use_tag:
            allow_paragraph = (
                use_name
                and "<p" not in inner_html
                and role in ("advert", "notice", "byline")
            )
            tag = self.choice(["div"] * 5 + ["section"] + ["p"] * allow_paragraph)
        return f'<{tag} {self.choice(["class", "class", "id"])}="{name}">{inner_html}</{tag}>'

    def inline_part(self, name: str, inner_html: str) -> str:
        """Wrap a section in a custom tag or span, with ``<hr>`` tags to keep it in its own block."""
        if self.chance(0.5):
            return f"<hr><site-{name}>{inner_html}</site-{name}><hr>"
        return f'<hr><span class="{name}">{inner_html}</span><hr>'

    def blurb(self) -> str:
        text = self.prose(
            2, self.choice([12, 25, 60])
        ) + f" {self.link()}" * self.chance(0.3)
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def links(self) -> str:
        links = [self.link() for _ in range(self.randint(1, 5))]
        if self.chance(0.4):
            return self.choice([" | ", " "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def link(self) -> str:
        return f'<a href="/x">{self.words(1, self.choice([1, 2, 7]))}</a>'

    def prose(
        self, min_words: int, max_words: int, period_probability: float = 0.85
    ) -> str:
        return self.words(min_words, max_words) + "." * self.chance(period_probability)

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(FILLER_WORDS, k=self.randint(min_words, max_words))
        ).capitalize()

    def some(self, *candidates) -> str:
        return "".join(
            builder() for builder, probability in candidates if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability
