"""Synthetic web pages in varied layouts, each with its expected article text blocks."""

import random

from tests.llm.corpus import WORDS

MARKUP_STYLES = (
    "elements",
    "telling classes",
    "opaque classes",
    "bare divisions",
    "tables",
)
SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
}
SEMANTIC_TAGS |= {
    "post": "article",
    "content": "main",
    "comments": "section",
    "comment": "article",
}


class PageGenerator:
    """Generates a random page with sections marked by semantic tags, by CSS classes, or not at all."""

    def __init__(self, markup_style: str, seed: int):
        self.markup = markup_style
        self.random = random.Random(seed)
        self.story = []
        self.opaque = {}

    def words(self, min_words, max_words, suffix=""):
        count = self.random.randint(min_words, max_words)
        return " ".join(self.random.choices(WORDS, k=count)).capitalize() + suffix

    def maybe(self, probability, markup):
        return markup if self.random.random() < probability else ""

    def box(self, class_name, inner_html):
        if self.markup in ("bare divisions", "tables"):
            return f"<div>{inner_html}</div>"
        tag = (
            SEMANTIC_TAGS.get(class_name, "div") if self.markup == "elements" else "div"
        )
        if self.markup == "opaque classes":
            class_name = self.opaque.setdefault(class_name, f"c{len(self.opaque)}")
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def links(self, max_words):
        items = (self.words(1, max_words) for _ in range(self.random.randint(3, 8)))
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{item}</a></li>' for item in items)
            + "</ul>"
        )

    def told(self, tag, text):
        self.story.append(text)
        first, _, rest = text.partition(" ")
        first_html = self.random.choice(
            [first, f"<b>{first}</b>", f'<a href="/">{first}</a>']
        )
        return f"<{tag}>{first_html if len(rest) > 20 else first}\n {rest}</{tag}>"

    def section(self):
        parts = []
        for _ in range(self.random.randint(1, 4)):
            parts.append(self.told("p", self.words(25, 150, ".")))
            block_type = self.random.choice(
                ["short", "list", "quote", "advert", *[None] * 4]
            )
            if block_type == "short":
                parts.append(self.told("p", self.words(1, 5, ".")))
            elif block_type == "list":
                parts += [
                    "<ul>",
                    *(self.told("li", self.words(2, 9)) for _ in range(3)),
                    "</ul>",
                ]
            elif block_type == "quote":
                parts.append(self.told("blockquote", self.words(8, 30, ".")))
            elif block_type == "advert":
                parts.append(self.box("advert", f'<a href="/">{self.words(3, 9)}</a>'))
        return "".join(parts)

    def post(self):
        headline = self.told("h1", self.words(4, 10))
        body = self.section()
        if self.random.random() < 0.5:
            body += self.told("h2", self.words(2, 6)) + self.section()
        return self.box(
            "post", headline + self.random.choice([body, self.box("text", body)])
        )

    def comments(self):
        reply_link = self.maybe(0.5, '<a href="/">Reply</a>')
        comment_bodies = (
            self.box("author", f"<b>{self.words(1, 2)}</b> 2020-01-0{day + 1}")
            + f"<p>{self.words(5, 120, '.')}</p>{reply_link}"
            for day in range(self.random.randint(1, 8))
        )
        thread = "".join(self.box("comment", body) for body in comment_bodies)
        return self.box("comments", f"<h3>{self.words(1, 2)}</h3>{thread}")

    def page(self):
        notice = self.box(
            "cookie-notice", f"<p>{self.words(20, 50, '.')}</p><button>OK</button>"
        )
        header = self.box("header", f'<a href="/">Site</a><p>{self.words(3, 8)}</p>')
        top = self.maybe(0.5, notice) + header + self.box("menu", self.links(2))
        form = f"<form><label>{self.words(5, 15, '.')}</label><input></form>"
        extras = self.maybe(0.7, self.comments()) + self.maybe(0.4, form)
        content = self.box("content", self.post() + extras)
        about = self.maybe(
            0.6, f"<h3>{self.words(1, 3)}</h3><p>{self.words(15, 60, '.')}</p>"
        )
        columns = self.random.sample(
            [content, self.box("sidebar", about + self.links(8))], 2
        )
        if self.markup == "tables":
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        footer = self.box(
            "footer", f"<p>&copy; {self.words(5, 40, '.')}</p>{self.links(2)}"
        )
        body = top + "".join(columns) + footer
        body = self.random.choice([body, self.box("page", body)])
        return f"<html><head><title>{self.story[0]} | Site</title></head><body>{body}</body></html>"
