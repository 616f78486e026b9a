"""Labelled web pages in common layouts, to learn from where no labelled pages
are at hand.

Every page is put together from regions: menus, notices, adverts, an article,
related links, reader comments, a footer and so on, in varying order, number and
markup.  Some pages name their regions by element, some by class, some hardly at
all.  The words mean nothing, so only structure, names and proportions can be learned.
"""

from __future__ import annotations

import random

#: Elements and class names that sites give to the regions of a page.
REGIONS = {
    "menu": ("nav", "nav menu navbar navigation topnav breadcrumb breadcrumbs tabs"),
    "header": ("header", "header masthead logo topbar branding site-header page-header"),
    "footer": ("footer", "footer site-footer copyright legal colophon page-footer bottom"),
    "sidebar": ("aside", "sidebar aside widget rail secondary side-column widget-area"),
    "notice": ("div", "cookie cookie-notice consent notice gdpr alert popup modal overlay cookie-banner"),
    "advert": ("div", "ad ads advert advertisement sponsored promo ad-slot banner-ad sponsor"),
    "related": ("aside", "related recommended trending popular more-stories read-next related-posts"),
    "share": ("div", "share social share-buttons follow social-links"),
    "comments": ("section", "comments comment-list discussion replies responses reader-comments disqus"),
    "form": ("form", "search login newsletter subscribe signup contact-form search-form"),
    "article": ("article", "article post content entry story entry-content post-content article-body main-content text"),
}


class PageMaker:
    """Makes pages, each with the text of its article: one line per block."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.by_element = self.by_class = True
        self.space, self.ending = " ", ""

    def words(self, few: int, most: int) -> str:
        letters = "aeioustrnlmdpécgü"
        count = min(most, few + int(self.chance.expovariate(3 / (most - few + 1))))
        made = ["".join(self.chance.choices(letters, k=self.chance.randint(1, 9))) for _ in range(count)]
        return self.space.join(word + self.ending for word in made)

    def sentences(self, few: int, most: int, longest: int = 30) -> str:
        return " ".join(self.words(1, longest).capitalize() + self.chance.choice("....?!") for _ in range(self.chance.randint(few, most)))

    def region(self, name: str, inside: str) -> str:
        element, names = REGIONS[name]
        element = element if self.by_element and self.chance.random() < 0.95 else "div"
        # An unnamed division says nothing, so hardly any region but the article is one.
        named = self.chance.random() < (0.98 if element == "div" and name != "article" else 0.9 * self.by_class)
        given = f' class="{self.chance.choice(names.split())}"' if named else ""
        return f"<{element}{given}>{inside}</{element}>"

    def links(self, few: int, most: int) -> str:
        made = [f'<a href="/x">{self.words(1, 6)}</a>' for _ in range(self.chance.randint(few, most))]
        if self.chance.random() < 0.8:
            return "<ul>" + "".join(f"<li>{link}</li>" for link in made) + "</ul>"
        return self.chance.choice([" | ", " "]).join(made)

    def surrounding(self, name: str) -> str:
        chance = self.chance
        if name in ("menu", "related", "share"):
            head = f"<h3>{self.words(1, 3)}</h3>" if name == "related" and chance.random() < 0.7 else ""
            return self.region(name, head + self.links(2, 12))
        if name == "header":
            return self.region(name, f'<a href="/">{self.words(1, 3)}</a>' + (f"<p>{self.words(2, 8)}</p>" if chance.random() < 0.4 else ""))
        if name == "footer":
            text = f"&copy; {self.words(1, 3)} &middot; {self.sentences(1, 2)}"
            return self.region(name, chance.choice([text, f"<p>{text}</p>", self.links(1, 8) + f"<p>{text}</p>"]))
        if name == "comments":
            said = lambda: f"<p>{self.sentences(1, 6)}</p>"
            each = chance.choice(["<li><b>{}</b>{}</li>", "<div class='comment'><b>{}</b>{}</div>", "<div>{}{}</div>"])
            every = "".join(each.format(self.words(1, 2), said()) for _ in range(chance.randint(1, 12)))
            return self.region(name, f"<h3>{self.words(1, 3)}</h3>{every}")
        if name == "form":
            return self.region(name, f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>")
        if name == "sidebar":
            return self.region(name, f"<h4>{self.words(1, 3)}</h4>" + chance.choice([self.links(2, 10), f"<p>{self.sentences(1, 3)}</p>"]))
        text = self.sentences(1, 4)
        return self.region(name, chance.choice([text, f"<p>{text}</p>", f"<p>{text} <a href='/x'>{self.words(1, 3)}</a></p>"]))

    def article(self) -> tuple[str, list[str]]:
        """An article's markup and its blocks of text.  Other regions stand between some of them."""
        chance, html, blocks = self.chance, [], []

        def add(markup: str, text: str) -> None:
            html.append(markup.format(text))
            blocks.append(text)

        if chance.random() < 0.85:
            add(chance.choice(["<h1>{}</h1>"] * 4 + ["<header><h1>{}</h1></header>", "<h2>{}</h2>"]), self.words(1, 12))
        plain = chance.random() < 0.3  # nothing but paragraphs, sometimes a great many and all of them short
        most, longest = chance.choice([(1, 2), (1, 8), (1, 30), (3, 30), (8, 30)])
        count = int(300 ** chance.uniform(0.5, 1)) if chance.random() < 0.1 else int(chance.expovariate(0.12))
        for _ in range(count + (not blocks)):
            kind = chance.random() * (0.75 if plain else 1)
            if kind < 0.75:
                add(chance.choice(["<p>{}</p>"] * 5 + ["<p>{}", "<p><b>{}<br>", "<div>{}</div>"]), self.sentences(1, most if chance.random() < 0.98 else 100, longest))
            elif kind < 0.82:
                add("<h2>{}</h2>", self.words(1, 8))
            elif kind < 0.88:
                html.append("<ul>")
                for _ in range(chance.randint(2, 6)):
                    add("<li>{}</li>", self.words(2, 20))
                html.append("</ul>")
            elif kind < 0.92:
                add("<blockquote><p>{}</p></blockquote>", self.sentences(1, 3))
            elif kind < 0.94:
                html.append("<table>")
                for _ in range(chance.randint(1, 4)):
                    html.append("<tr>")
                    add("<td>{}</td>", self.words(1, 4))
                    add("<td>{}</td>", self.words(1, 4))
                html.append("</table>")
            elif kind < 0.96:
                add("<figure><img src='x'><figcaption>{}</figcaption></figure>", self.words(3, 15))
            else:
                html.append(self.surrounding(chance.choice(["advert", "related", "share", "notice"])))
        return "".join(html), blocks

    def page(self) -> tuple[str, str]:
        """(html, text): a page and the text of its article."""
        chance, self.space, self.ending = self.chance, " ", ""
        if chance.random() < 0.03:  # no page around the text
            text = self.sentences(1, 5)
            return chance.choice(["{}", "<p>{}</p>", "<body><div>{}</div></body>"]).format(text), _read(text)
        self.space, self.ending = chance.choice([(" ", "")] * 8 + [(" | ", ""), (" ", "###"), (" ", "&amp;&amp;")])
        self.by_element, self.by_class = chance.choice([(True, True), (True, True), (True, False), (False, True)])
        article, blocks = self.article()
        some = lambda names, share: "".join(self.surrounding(name) for name in names.split() if chance.random() < share)
        inner = self.region("article", article + some("share related comments", 0.15))
        if chance.random() < 0.4:
            element = "main" if self.by_element else "div"
            inner = f"<{element}>{some('menu notice advert', 0.15)}{inner}{some('related comments form', 0.3)}</{element}>"
        inner = some("sidebar", 0.15) + inner + some("sidebar comments related", 0.25)
        if chance.random() < 0.3:
            inner = f"<div>{inner}</div>"
        body = some("notice", 0.2) + some("header", 0.4) + some("menu", 0.8) + some("form notice advert", 0.3) + inner + some("advert notice", 0.15) + some("footer", 0.9)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>", "\n".join(map(_read, blocks))


def _read(text: str) -> str:
    return text.replace("&amp;", "&")


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, str]]:
    """``count`` pages with the text that extraction should give, always the same for a seed."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
