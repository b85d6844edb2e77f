"""Infer an HTML element's role in a page from its tag and attributes, encoded as a bitmask."""

import re
from functools import lru_cache

# Training pages label their main content with this attribute: "1" on an element that contains it,
# and "0" on any descendant to exclude.
ANNOTATION_ATTRIBUTE = "data-main"

# Tags that always become nodes, grouped by kind.
TAG_KINDS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
    "box": "div section center details summary hgroup",
    "article": "article",
    "main": "main",
    "nav": "nav",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend label search",
}
# Keywords commonly used to name page sections: English first, then German, Spanish and French.
ATTRIBUTE_KINDS = {
    "content_word": "article body content entry main post prose story text "
    "artikel inhalt articulo contenido contenu",
    "menu_word": "breadcrumb crumb menu nav navi navigation pager pagination toc",
    "header_word": "banner brand head header logo masthead topbar kopf cabecera entete",
    "footer_word": "colophon contentinfo copyright foot footer legal impressum",
    "sidebar_word": "aside complementary rail side widget seitenleiste lateral",
    "notice_word": "alert alertdialog consent cookie dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup hinweis aviso",
    "advert_word": "ad adsbygoogle adsense advert advertisement advertising promo promoted "
    "promotion sponsor sponsored anzeige werbung anuncio publicidad publicite",
    "comment_word": "comment discussion disqus feedback reaction replies reply respond response "
    "kommentar kommentare comentario commentaire",
    "extra_word": "byline cta meta more popular recommended related share sharing social tags "
    "teaser trending",
    "form_word": "form login newsletter signup subscribe subscription",
}
# An element can also be hidden, or contain an input field or a button.
KINDS = [*TAG_KINDS, *ATTRIBUTE_KINDS, "hidden", "field", "button"]
KIND_BITS = {kind: 1 << index for index, kind in enumerate(KINDS)}
TAG_BITS = {
    tag: KIND_BITS[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}

_WORD_BITS = {
    word: KIND_BITS[kind]
    for kind, words in ATTRIBUTE_KINDS.items()
    for word in words.split()
}
# Matches a keyword with an optional position prefix or layout suffix, e.g. "topnav" or "adbox".
_COMPOUND_PATTERN = re.compile(
    f"(?:bottom|global|left|main|page|reader|right|site|top|user)?({'|'.join(_WORD_BITS)})s?"
    "(?:area|banner|bar|block|box|container|list|section|slot|unit|wrap|wrapper)?"
)
# Matches modifiers that describe an element's context or topic, not its role, e.g. "has-sidebar".
_MODIFIER_PATTERN = re.compile(
    "(?:^|[-_])(?:has|no|with|without)[-_].*|^(?:category|tag)-.*|^.*-open$"
)
_NAMING_ATTRIBUTES = (
    "class id role itemprop data-component data-module data-role data-testid"
)
_HIDDEN_CLASSES = {
    "d-none",
    "hidden",
    "screen-reader-text",
    "sr-only",
    "visually-hidden",
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MAX_LABEL_LENGTH = 2


@lru_cache(maxsize=1024)
def read_attributes(tag: str, source: str) -> tuple[int, bool | None]:
    """Parse an element's attributes into a bitmask of kinds and its annotation, if any."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    keyword_bits = [_get_keyword_bits(name) for name in _names(tag, attrs)]
    # A name with two content keywords, e.g. "article-body", overrides the element's other names.
    if [KIND_BITS["content_word"]] * 2 in keyword_bits:
        keyword_bits = [[KIND_BITS["content_word"]]]
    kind_mask = sum({bit for bits in keyword_bits for bit in bits}) | KIND_BITS[
        "hidden"
    ] * _is_hidden(attrs)
    return kind_mask, (
        attrs[ANNOTATION_ATTRIBUTE] == "1" if ANNOTATION_ATTRIBUTE in attrs else None
    )


def _names(tag: str, attrs: dict[str, str]) -> list[str]:
    """Return the names that identify an element, such as its classes, id and role.

    Heading ids and long ARIA labels are skipped because they only repeat the page text.
    """
    is_heading = TAG_BITS.get(tag) in (KIND_BITS["headline"], KIND_BITS["heading"])
    naming_attrs = (
        name for name in _NAMING_ATTRIBUTES.split() if not (is_heading and name == "id")
    )
    names = [
        name for attribute in naming_attrs for name in attrs.get(attribute, "").split()
    ]
    names += [
        attribute for attribute in attrs if f"{attribute}-".startswith("data-ad-")
    ]
    if len(label_words := attrs.get("aria-label", "").split()) <= _MAX_LABEL_LENGTH:
        names += label_words
    return [*names, tag] if "-" in tag else names


def _get_keyword_bits(name: str) -> list[int]:
    matches = (
        _COMPOUND_PATTERN.fullmatch(word.lower())
        for word in _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", name))
    )
    return [_WORD_BITS[match[1]] for match in matches if match]


def _is_hidden(attrs: dict[str, str]) -> bool:
    return bool(
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_CLASSES.intersection(attrs.get("class", "").split())
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
