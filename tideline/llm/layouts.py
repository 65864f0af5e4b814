"""Practice pages for the block labeller: common page layouts, filled with invented words, whose main text is known."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# What surrounds an article: usual elements, usual class names, and usual phrases in four languages.
SURROUNDINGS = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb topbar toc",
             "Home|News|About us|Contact|Log in|Startseite|Kontakt|Über uns|Accueil|Connexion|Inicio|Contacto|Next page"),
    "header": ("header div", "header masthead banner logo site-header",
               "Daily news|Welcome|Willkommen|Bienvenue|Bienvenido|Search this site|Edition"),
    "notice": ("div section dialog", "cookie notice consent alert gdpr popup message",
               "We use cookies|Accept all|Wir verwenden Cookies|Nous utilisons des cookies|Usamos cookies|Please enable JavaScript"),
    "advert": ("div aside", "ad ads advert advertisement sponsored promo",
               "Advertisement|Sponsored|Buy now|Anzeige|Jetzt kaufen|Publicité|Publicidad|Special offer"),
    "sidebar": ("aside div section", "sidebar widget related share social recommended tags",
                "Related articles|Most read|Follow us|Share this|Mehr zum Thema|À lire aussi|Lo más leído|Tags"),
    "form": ("form", "newsletter subscribe search login signup",
             "Subscribe to our newsletter|Your email|Send|Newsletter abonnieren|Votre adresse|Suscribirse|Password"),
    "comments": ("section div ol", "comments comment-list respond discussion replies",
                 "Reply|Posted by|3 comments|Leave a comment|Antworten|Kommentare|Répondre|Commentaires|Responder"),
    "footer": ("footer div", "footer copyright legal site-footer colophon",
               "All rights reserved|Privacy policy|Terms of use|Impressum|Datenschutz|Mentions légales|Aviso legal|© Copyright"),
}
PHRASES = "|".join(phrases for _, _, phrases in SURROUNDINGS.values())
MAIN_NAMES = "content article post entry story main text body article-body post-content"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu er an en st".split()
INVENTED = [a + b + c for a in SYLLABLES for b in ("", *SYLLABLES) for c in ("", "nd", "s")]
PLAIN = 0.2


@dataclass
class Composer:
    """Writes a page piece by piece and notes for every text block whether it is main text."""

    random: np.random.Generator
    page: list[str] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)

    def pick(self, options: str, split: str | None = None) -> str:
        listed = options.split(split)
        return listed[self.random.integers(len(listed))]

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def count(self, most: int) -> int:
        """From one to ``most``, small numbers being as likely as large ones."""
        return int(np.exp(self.random.uniform(0, np.log(most + 1))))

    def words(self, most: int) -> str:
        """From one to ``most`` invented words, at times all the same."""
        count = self.count(most)
        if self.chance(0.05):
            return " ".join([INVENTED[self.random.integers(len(INVENTED))]] * count)
        return " ".join(INVENTED[i] for i in self.random.integers(len(INVENTED), size=count))

    def block(self, tag: str, text: str, label: int) -> None:
        end = "" if tag == "p" and self.chance(0.2) else f"</{tag}>"
        start = "<b>" if self.chance(0.1) else ""
        self.page.append(f"<{tag}>{start}{text}{'<br>' if self.chance(0.1) else ''}{end}")
        self.labels.append(label)

    def surround(self, role: str) -> None:
        """A part of the page that is not main text, sometimes without any telling name."""
        tags, names, phrases = SURROUNDINGS[role]
        tag = self.pick(tags)
        named = tag not in ("div", "ul", "ol", "section") and self.chance(0.5) or self.chance(PLAIN)
        self.page.append(f"<{tag}>" if named else f'<{tag} {self.pick("class id")}="{self.pick(names)}">')

        def text(most: int) -> str:
            return self.pick(phrases, "|") if self.chance(0.5) else self.words(most)

        if role == "menu" or self.chance(0.2):
            self.page.append("<ul>")
            for _ in range(self.random.integers(2, 9)):
                self.block("li", f'<a href="/">{text(3)}</a>', 0)
            self.page.append("</ul>")
        elif tag == "div" and self.chance(0.4) or tag == "footer":
            self.page.append(text(20))
            self.labels.append(0)
        else:
            for _ in range(self.random.integers(1, 7 if role == "comments" else 3)):
                self.block(self.pick("p div h3 p"), text(60 if role == "comments" else 15), 0)
        self.page.append(f"</{tag}>")

    def article(self) -> None:
        """The main text, at times with other parts within its element."""
        kind = self.pick("article main div plain article")
        tag = "div" if kind in ("div", "plain") else kind
        self.page.append(f'<{tag} {self.pick("class id")}="{self.pick(MAIN_NAMES)}">' if kind == "div" or self.chance(0.3) else f"<{tag}>")
        if self.chance(0.9):
            head = self.chance(0.1)
            self.page.append("<header>" if head else "")
            self.block("h1", self.words(12), 1)
            self.page.append("</header>" if head else "")
        for _ in range(self.count(40)):
            text = self.pick(PHRASES, "|") if self.chance(0.05) else self.words(150)
            for _ in range(self.count(60) if self.chance(0.03) else 1):
                self.block(self.pick("p p p p p p p p h2 li blockquote div pre"), text, 1)
            if self.chance(0.03):
                self.surround(self.pick("advert sidebar form"))
        if self.chance(0.1):
            self.surround("comments")
        self.page.append(f"</{tag}>")


def practice_page(random: np.random.Generator) -> tuple[str, list[int]]:
    """A page and, for each of its text blocks, 1 for main text and 0 for anything else."""
    composer = Composer(random)
    if composer.chance(0.05):
        composer.page.append(composer.words(200))
        return composer.page[0], [1]
    composer.page.append("<!DOCTYPE html><html><head><title>t</title></head><body>")
    if composer.chance(0.95):
        for role in ("header", "menu", "notice", "advert", "sidebar"):
            if composer.chance(0.8 if role == "menu" else 0.4):
                composer.surround(role)
    composer.article()
    if composer.chance(0.95):
        for role in ("sidebar", "comments", "form", "advert", "footer"):
            if composer.chance(0.8 if role == "footer" else 0.3):
                composer.surround(role)
    composer.page.append("</body></html>")
    return "".join(composer.page), composer.labels
