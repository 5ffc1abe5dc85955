"""Tokenize possibly malformed HTML into a stream of words and block markers."""

import re
from collections import Counter
from html import unescape

# A block marker is this character, which never occurs in a word, followed by the zone and tag.
BLOCK_SEPARATOR = "\x1f"

# Zones, from least to most likely to be main text. FURNITURE is boilerplate. BURIED is an article
# nested in boilerplate, used only as a fallback, e.g. when a form wraps the whole page.
FURNITURE, BURIED, UNMARKED, MAIN, ARTICLE = range(5)

# Elements whose content is never part of the page text.
NON_CONTENT_TAGS = "script|style|title|textarea|template|noscript|iframe|svg"

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({NON_CONTENT_TAGS})(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Inline elements do not break a block, void elements have no end tag, and elements with an optional
# end tag are implicitly closed by the next start tag of the same name.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())

# Tags, and keywords in class names, ids and roles, that identify boilerplate or the article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)
SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
HIDDEN_PATTERN = re.compile(
    r"""\shidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true"""
)


def _classify_element(tag: str, attributes: str, parent_zone: int) -> int:
    """Return an element's zone based on its tag, its attributes and its parent's zone."""
    if tag in ("html", "body", "main"):
        return max(parent_zone, MAIN) if tag == "main" else parent_zone
    names = []
    boilerplate_hints = {tag} & BOILERPLATE_TAGS
    if attributes and (parent_zone != FURNITURE or tag == "article"):
        attributes = attributes.lower()
        if HIDDEN_PATTERN.search(attributes):
            return FURNITURE
        names = " ".join(
            value.strip("\"'")
            for value in SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes)
        ).split()
        for name in names:
            if not name.startswith(("has-", "with-", "no-", "tag-", "category-")):
                boilerplate_hints |= BOILERPLATE_KEYWORDS.intersection(
                    re.split("[^a-z]+", name)
                )
    # A header inside an article contains the headline, so it is not boilerplate.
    if boilerplate_hints - ({"header"} if parent_zone in (ARTICLE, BURIED) else set()):
        return FURNITURE
    if tag == "article" or ARTICLE_NAMES.intersection(names):
        return BURIED if parent_zone <= BURIED else ARTICLE
    return max(parent_zone, MAIN) if "main" in names else parent_zone


class _BlockCollector:
    """Tracks open elements and collects the text between block boundaries."""

    def __init__(self):
        self.found: list[tuple[int, str, str]] = []
        self._stack = [("", UNMARKED)]
        self._open = Counter()
        self._parts: list[str] = []
        self._block = self._stack[-1]
        self._only_links = True

    def text(self, text: str) -> None:
        # Skip inline boilerplate, such as a hidden span, inside a content block.
        if self._stack[-1][1] != FURNITURE or self._block[1] == FURNITURE:
            self._parts.append(unescape(text))
            self._only_links &= self._open["a"] > 0 or not text.strip(" \t\r\n|·•/>-")

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.flush()
            is_next_sibling = tag == self._block[0] and tag in OPTIONAL_END_TAGS
            if is_next_sibling or (self._block[0] == "p" and tag not in VOID_TAGS):
                self.end(self._block[0])
        if tag not in VOID_TAGS and not attributes.endswith("/"):
            self._stack.append(
                (tag, _classify_element(tag, attributes, self._stack[-1][1]))
            )
            self._open[tag] += 1
            if tag not in INLINE_TAGS:
                self._block = self._stack[-1]

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            while (
                self._open[tag]
                and self._stack[-1] is not self._block
                and self._pop() != tag
            ):
                pass
            return
        self.flush()
        while self._open[tag] and self._pop() != tag:
            pass
        self._block = self._stack[-1]

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        return tag

    def flush(self) -> None:
        if self._parts:
            tag, zone = self._block
            if block_text := " ".join("".join(self._parts).split()):
                is_menu = self._only_links and zone != ARTICLE
                self.found.append((FURNITURE if is_menu else zone, tag, block_text))
            self._parts, self._only_links = [], True


def token_stream(html: str) -> str:
    """Return a page's blocks in order, each as a marker and its decoded words, joined by spaces.

    If the page marks up its article or main content, all other blocks are labelled as boilerplate.
    """
    collector = _BlockCollector()
    leading_text, *rest = MARKUP.split(OVERLONG_REFERENCE.sub("�", html))
    collector.text(leading_text)
    for closing, tag, attributes, text in zip(
        *(rest[i::5] for i in range(1, 5)), strict=True
    ):
        if closing:
            collector.end(tag.lower())
        elif tag:
            collector.start(tag.lower(), attributes)
        if text:
            collector.text(text)
    collector.flush()
    best_zone = max((zone for zone, _, _ in collector.found), default=FURNITURE)
    return " ".join(
        f"{BLOCK_SEPARATOR}{zone if zone == best_zone else FURNITURE}{tag} {block_text}"
        for zone, tag, block_text in collector.found
    )
