"""Pages to train the block labeller on: made-up text in the layouts that web sites use.

Every page mixes an article with menus, adverts and the like, marked up by tag names, by class names or
hardly at all.  A mark at the start of each text of the article tells what the labeller should find.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Starts every text that belongs to the article.
MARK = "\ue000"

#: The parts of a page around its article: the tags, the class names and the words that they often have.
AROUND = {
    "menu": ("nav ul div", "nav navbar menu navigation topnav breadcrumb breadcrumbs pagination pager toc", "home start menu inicio accueil über contact next previous"),
    "header": ("header div", "header masthead topbar branding logo banner", "welcome search login news willkommen bienvenue"),
    "footer": ("footer div", "footer bottom copyright colophon legal imprint", "© copyright privacy terms rights reserved impressum datenschutz mentions legales"),
    "sidebar": ("aside div", "sidebar side widget rail secondary related more recommended popular trending latest", "related popular more most read latest tags archive"),
    "notice": ("div section", "notice cookie cookies consent gdpr alert popup modal overlay disclaimer newsletter subscribe", "we use cookies accept consent subscribe newsletter akzeptieren accepter aceptar javascript"),
    "advert": ("div aside ins", "ad ads advert advertisement adsense sponsored sponsor promo promotion", "sponsored advertisement anzeige publicité publicidad buy now"),
    "form": ("form", "form search login signup contact register", "name email password submit search send suche rechercher buscar"),
    "comments": ("section div ol", "comments comment commentlist replies responses discussion disqus reviews", "reply comments says wrote antworten répondre responder"),
    "share": ("div ul", "share social sharing follow buttons", "share tweet facebook follow teilen partager compartir"),
}

ARTICLE_TAGS = "article main section div"
ARTICLE_NAMES = "content article post entry story body text main maincontent articlebody postcontent entrycontent page"
FRAMES = "page wrapper container row col outer inner site layout grid"

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve éc ü ß ción lé ä ñ que ch ge be sch eau aux".split()


class PageMaker:
    """Random pages; the same seed gives the same ones."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def pick(self, names: str) -> str:
        return self.rng.choice(names.split())

    def words(self, low: int, high: int, known: str = "") -> str:
        """A text; about a third of the short ones have a word from ``known``."""
        rng = self.rng
        n = low if rng.random() < 0.1 else int(low * (high / low) ** rng.random())
        out = ["".join(rng.choice(_SYLLABLES) for _ in range(rng.randrange(1, 5))) for _ in range(n)]
        if known and rng.random() < 0.35:
            out[rng.randrange(n)] = self.pick(known)
        text = " ".join(out)
        return text[:1].upper() + text[1:] + rng.choice([".", ".", "", "!"])

    def element(self, tag: str, names: str, inside: str, named: float) -> str:
        """The element with a class or id with probability ``named``, alone or joined to another word."""
        name = ""
        if names and self.rng.random() < named:
            value = self.pick(names)
            value = self.rng.choice([value, value, f"{self.pick(FRAMES)}-{value}", f"{value}-{self.pick(FRAMES)}", f"{value} {self.pick(FRAMES)}"])
            name = f' {self.rng.choice(["class", "class", "id"])}="{value}"'
        return f"<{tag}{name}>{inside}</{tag}>"

    def around(self, kind: str, named: float) -> str:
        """Menus, adverts and so on."""
        tags, names, known = AROUND[kind]
        rng, tag = self.rng, self.pick(tags)
        if kind == "comments":
            inside = "".join(f"<div><p>{self.words(1, 3, known)}</p><p>{self.words(3, 80)}</p></div>" for _ in range(rng.randrange(1, 6)))
        elif kind in ("menu", "share", "sidebar") or (kind in ("header", "footer") and rng.random() < 0.5):
            links = [f'<a href="/">{self.words(1, 8, known)}</a>' for _ in range(rng.randrange(2, 10))]
            inside = "".join(f"<li>{x}</li>" for x in links) if tag in ("ul", "ol") or rng.random() < 0.7 else " ".join(links)
            inside = inside if tag in ("ul", "ol") or "<li>" not in inside else f"<ul>{inside}</ul>"
            inside = (f"<h3>{self.words(1, 4, known)}</h3>" if kind == "sidebar" else "") + inside
        elif kind == "form":
            inside = "".join(f"<label>{self.words(1, 5, known)}</label><input><br>" for _ in range(rng.randrange(1, 5)))
        else:
            texts = [self.words(1, 30, known) for _ in range(rng.randrange(1, 3))]
            inside = "".join(f"<p>{x}</p>" for x in texts) if rng.random() < 0.5 else " ".join(texts)
        # Parts without any name must be known by tag, or by what they hold.
        return self.element(tag, names, inside, 1.0 if tag in ("div", "section", "ol", "ul", "ins") and kind != "menu" else named)

    def article(self, named: float) -> str:
        """Headings, paragraphs, lists and tables, now and then with an advert in between."""
        rng = self.rng
        text = lambda low, high: MARK + self.words(low, high)
        parts = [f"<h1>{text(1, 12)}</h1>"] if rng.random() < 0.85 else []
        if parts and rng.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(int(20 ** rng.random())):
            form = rng.random()
            if form < 0.7:
                parts.append(rng.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>", '<p>{} <a href="/">more</a></p>']).format(text(1, 200)))
            elif form < 0.8:
                parts.append(f"<h{rng.randrange(2, 5)}>{text(1, 8)}</h2>")
            elif form < 0.88:
                parts.append("<ul>" + "".join(f"<li>{text(1, 30)}</li>" for _ in range(rng.randrange(1, 6))) + "</ul>")
            elif form < 0.91:
                parts.append("<table>" + "".join(f"<tr><td>{text(1, 4)}</td><td>{text(1, 4)}</td></tr>" for _ in range(rng.randrange(1, 5))) + "</table>")
            elif form < 0.95:
                parts.append(rng.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"]).format(text(3, 40)))
            else:
                parts.append(self.around(self.pick("advert share notice sidebar"), 1.0))
        return self.element(self.pick(ARTICLE_TAGS), ARTICLE_NAMES, "".join(parts), named)

    def page(self) -> str:
        rng, named = self.rng, self.rng.choice([0.3, 0.9, 1.0])
        kinds = [k for k in AROUND if rng.random() < 0.5]
        rng.shuffle(kinds)
        before = [k for k in kinds if k not in ("footer", "comments") and rng.random() < 0.6]
        parts = [self.around(k, named) for k in before] + [self.article(named)] + [self.around(k, named) for k in kinds if k not in before]
        for _ in range(rng.randrange(0, 3)):  # frames around neighbouring parts
            i, j = sorted(rng.sample(range(len(parts) + 1), 2))
            parts[i:j] = [self.element("div", FRAMES, "".join(parts[i:j]), 0.7)]
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(parts)}</body></html>"


def made_up_pages(n: int, seed: int = 1) -> Iterator[str]:
    """``n`` pages whose article texts start with :data:`MARK`."""
    maker = PageMaker(seed)
    return (maker.page() for _ in range(n))
