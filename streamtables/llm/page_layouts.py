"""Labelled web pages to train the main-text classifier on: usual layouts filled with random words.

Real pages come without labels.  These have the parts that sites have - menus, notices,
adverts, sidebars, forms, reader comments - under their usual tags and class names, around an
article whose place is known.
"""

from __future__ import annotations

from random import Random

MAIN = ["article", "content", "post", "entry-content", "post-body", "story", "article-body", "main-content", "text"]
PARTS = {
    "menu": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "toc", "pagination", "navigation"],
    "header": ["header", "masthead", "top-bar", "site-header", "branding"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "colophon"],
    "side": ["sidebar", "aside", "widget", "related", "recommended", "popular", "more-stories", "trending"],
    "advert": ["ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "ad-slot"],
    "notice": ["cookie-notice", "cookie", "notice", "consent", "gdpr", "alert", "popup", "modal", "newsletter", "subscribe", "paywall"],
    "form": ["form", "login", "search", "search-form", "signup", "contact-form"],
    "comments": ["comments", "comment-list", "comment", "replies", "reply", "discussion", "responses", "disqus"],
    "sharing": ["share", "social", "share-buttons", "tags", "byline", "author-bio", "meta"],
}
_TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "side": ["aside", "div", "section"], "form": ["form", "div"], "comments": ["section", "div", "ol"]}

#: Marks the parts that are main text; no page on the web has it.
LABEL = "data-main"


class _Page:
    def __init__(self, seed: int):
        self.r = Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        out = ["".join(r.choice("aeiourtnslmdcp") for _ in range(r.randint(2, 9))) for _ in range(r.randint(low, high))]
        for i in range(r.randint(6, 14), len(out), r.randint(7, 14)):
            out[i] += r.choice([".", ".", ","])
        return " ".join(out).capitalize() + r.choice([".", ".", ""])

    def name(self, names: list[str]) -> str:
        r = self.r
        return r.choice(["", f' class="{r.choice(names)}"', f' class="{r.choice(names)} {r.choice(["box", "row", "wide", "x1"])}"', f' id="{r.choice(names)}"'])

    def links(self) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{self.words(1, 4)}</a></li>' for i in range(self.r.randint(2, 9))) + "</ul>"

    def aside(self, kind: str) -> str:
        """A part that is not main text; without a telling tag it has a telling name."""
        r = self.r
        tag = r.choice(_TAGS.get(kind, ["div", "div", "section", "aside"] if kind != "sharing" else ["div", "p"]))
        name = self.name(PARTS[kind])
        if not name and tag in ("div", "section", "ul", "ol", "p"):
            name = f' class="{r.choice(PARTS[kind])}"'
        text = lambda low, high: "".join(f"<p>{self.words(low, high)}</p>" for _ in range(r.randint(1, 3)))
        inner = {
            "menu": self.links,
            "header": lambda: r.choice([f"<h1>{self.words(1, 3)}</h1>", f"<h2>{self.words(1, 4)}</h2>", self.words(1, 6)]) + r.choice(["", self.links()]),
            "footer": lambda: r.choice(["&copy; ", ""]) + self.words(3, 20) + r.choice(["", self.links(), text(3, 20)]),
            "side": lambda: r.choice([f"<h3>{self.words(1, 4)}</h3>", ""]) + r.choice([self.links(), text(4, 40)]),
            "advert": lambda: r.choice([self.words(3, 20), text(3, 30), f'<a href="/x">{self.words(2, 9)}</a>']),
            "notice": lambda: r.choice([self.words(5, 30), text(5, 40)]) + r.choice(["", "<button>OK</button>"]),
            "form": lambda: f"<label>{self.words(1, 3)}</label><input><p>{self.words(2, 20)}</p><button>{self.words(1, 2)}</button>",
            "comments": lambda: "".join(r.choice(["<div class='comment'>{}</div>", "<li>{}</li>", "<div>{}</div>"]).format(text(4, 70)) for _ in range(r.randint(1, 6))),
            "sharing": lambda: r.choice([self.words(1, 8), self.links()]),
        }[kind]()
        return f"<{tag}{name}>{inner}</{tag}>"

    def block(self) -> str:
        r, main = self.r, f" {LABEL}"
        return r.choices(
            [
                lambda: f"<p{main}>{self.words(1, r.choice([4, 30, 120]))}</p>",
                lambda: f"<p{main}>{self.words(5, 40)} <a href='/a'>{self.words(1, 3)}</a> {self.words(3, 30)}</p>",
                lambda: f"<p{main}><b>{self.words(2, 30)}<br>",
                lambda: f"<h2{main}>{self.words(1, 8)}</h2>",
                lambda: f"<ul{main}>" + "".join(f"<li{main}>{self.words(1, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>",
                lambda: f"<blockquote{main}><p{main}>{self.words(5, 50)}</p></blockquote>",
                lambda: f"<table{main}>" + "".join(f"<tr{main}><td{main}>{self.words(1, 4)}</td><td{main}>{self.words(1, 4)}</td></tr>" for _ in range(r.randint(2, 5))) + "</table>",
                lambda: f"<div{main}>{self.words(5, 60)}</div>",
                lambda: f"<figure{main}><img><figcaption{main}>{self.words(3, 15)}</figcaption></figure>",
            ],
            [60, 10, 12, 6, 4, 3, 1, 3, 1],
        )[0]()

    def html(self) -> str:
        r = self.r
        some = lambda kinds, share: "".join(self.aside(k) for k in kinds if r.random() < share)
        blocks = [r.choice([f"<h1 {LABEL}>{self.words(2, 12)}</h1>", ""])] + [self.block() for _ in range(r.choice([1, 2, 3, 5, 8, 12, 20]))]
        for kind in ("advert", "side", "sharing", "form", "notice"):  # between the paragraphs
            if r.random() < 0.15:
                blocks.insert(r.randint(1, len(blocks)), self.aside(kind))
        tag = r.choice(["article", "article", "article", "main", "div", "section"])
        name = self.name(MAIN)
        if not name and tag in ("div", "section"):
            name = f' class="{r.choice(MAIN)}"'
        main = f"<{tag}{name} {LABEL}>{''.join(blocks)}{some(['sharing', 'comments'], 0.15)}</{tag}>"
        if r.random() < 0.3:
            main = f"<{r.choice(['main', 'div'])}{self.name(['wrapper', 'container', 'page', 'main'])} {LABEL}>{some(['menu', 'side'], 0.3)}{main}{some(['side', 'comments', 'form'], 0.4)}</div>"
        before = some(["notice", "header", "menu", "advert", "form"], 0.5)
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{before}{main}{some(['comments', 'side', 'advert', 'notice', 'footer'], 0.5)}" + r.choice(["</body></html>", ""])


def training_pages(n: int, seed: int = 0) -> list[str]:
    """n different pages, the same for the same seed."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(n)]
