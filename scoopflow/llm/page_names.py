"""Infer page section hints from an element's class, ID and role attributes."""

import re
from functools import lru_cache
from typing import NamedTuple

# Keywords, in several languages, that almost always identify a page section.
STRONG_KEYWORDS = {
    "header": "header|masthead|topbar|kopfzeile|cabecera|encabezado|entete",
    "menu": "nav|navbar|navigation|menubar|breadcrumb|pagination|pager|toolbar|navegacion",
    "footer": "footer|contentinfo|colophon|imprint|fusszeile|impressum|rodape",
    "sidebar": "sidebar|aside|complementary|widget|seitenleiste",
    "notice": "cookie|gdpr|popup|modal|overlay",
    "advert": (
        "ad|advert|advertisement|adslot|adsbygoogle|sponsored|promo|werbung|anzeigen?|reklame"
        "|publicidad|publicidade|anuncio|publicite|pubblicita|advertentie"
    ),
    "form": "newsletter|subscribe|signup|login",
    "comments": (
        "comment|commentlist|disqus|(?:leser)?kommentare?|comentario|commentaire|commenti|reactie"
    ),
    "extras": "teaser|byline",
}
# Keywords that often identify a page section, but can also be the topic of an article section.
WEAK_KEYWORDS = {
    "content": "article|content|main|post|entry|story|body|text|prose|inhalt|contenido|contenu",
    "header": "head|top|logo|branding",
    "menu": "menu|skip|link",
    "footer": "foot|copyright|legal|bottom",
    "sidebar": "side|rail|lateral",
    "notice": "consent|privacy|notice|alert|dialog|disclaimer|hinweis|aviso",
    "advert": "advertising|banner|sponsor",
    "form": "form|search|subscription|formular|formulario|formulaire",
    "comments": "reply|replies|respond|response|discussion|thread|feedback",
    "extras": "related|recommended|popular|trending|share|sharing|social|tags|meta",
}
# Each group is an input feature; the model learns how to weight it.
HINTS = tuple(WEAK_KEYWORDS)

_SURE, _LOOSE = (
    {hint: re.compile(f"(?:{keywords})s?") for hint, keywords in groups.items()}
    for groups in (STRONG_KEYWORDS, WEAK_KEYWORDS)
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes like "has-sidebar", "tag-privacy" and "comments-open" do not identify a section.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no|tag|category)[-_][\w-]*|[a-z]+-(?:open|closed)\b)"
)


class NameHints(NamedTuple):
    """The hint groups matched by an element's names, and whether any match is a strong keyword."""

    groups: frozenset[str]
    is_sure: bool


@lru_cache(maxsize=4096)
def hints_of(names: str) -> NameHints:
    """Return the hints matched by an element's raw class, ID or role attribute values."""
    words = tokenize_names(_MODIFIER_CLASS.sub(" ", names))
    strong_hints, weak_hints = (
        {
            hint
            for hint, pattern in patterns.items()
            if any(map(pattern.fullmatch, words))
        }
        for patterns in (_SURE, _LOOSE)
    )
    return NameHints(frozenset(strong_hints | weak_hints), bool(strong_hints))


def tokenize_names(names: str) -> set[str]:
    """Split names such as ``related-work`` and ``userComments`` into lowercase words."""
    return {word.lower() for word in _WORD.findall(names)}
