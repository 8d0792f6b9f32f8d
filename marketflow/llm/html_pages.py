"""Parse an HTML page into text blocks and score their containers for main-text extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML tags grouped by layout role. Any other tag is treated as inline.
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_CONTAINER_TAGS = {"article", "main", "section", "div", "td", "center"}
_PARAGRAPH_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_OTHER_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol pre summary table tbody "
    "tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
_CONTROL_TAGS = {
    "button",
    "select",
    "label",
    "svg",
    "template",
    "object",
    "video",
    "audio",
    "canvas",
}
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | _OTHER_BLOCK_TAGS | _BOILERPLATE_TAGS
# Inline elements that a class or attribute can mark as boilerplate.
_INLINE_CANDIDATE_TAGS = {"span", "a", "small", "ins"}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in classes, ids and roles that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo recommended related replies reply respond share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = {
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
}
# Classes with these prefixes describe a state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = {"has", "with", "no", "without", "tag", "category"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{4,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fraction of a container's text that also counts towards its parent's score.
_SCORE_PROPAGATION_FACTOR = 0.5
_ARTICLE_BONUS = 2.0
_NAME_BONUS = 1.25
_HEADLINE_BONUS = 1.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


class _Element:
    """An HTML element with classification flags and text statistics, aggregated over its subtree after parsing."""

    furniture = named_content = is_header = has_headline = has_main = False
    chars = link_chars = links = 0
    prose = score = 0.0
    classes = name = ""

    def __init__(
        self, tag: str, parent: _Element | None, attribute_text: str = ""
    ) -> None:
        self.tag, self.parent = tag, parent
        self.in_article = tag == "article" or parent is not None and parent.in_article
        if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS:
            self.furniture = True
            self.is_header = tag == "header"
        if attribute_text:
            self._read_attributes(attribute_text)

    def _read_attributes(self, attribute_text: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        self.classes = attributes.get("class", "")
        names = f"{self.classes} {attributes.get('id', '')}".split()
        self.name = names[0] if names else ""
        tokenized_names = map(
            _NAME_WORD.findall,
            (*names, attributes.get("role", ""), attributes.get("itemprop", "")),
        )
        words = {
            word.lower()
            for tokens in tokenized_names
            if tokens and tokens[0].lower() not in _QUALIFIERS
            for word in tokens
        }
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if (
            hidden
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        ):
            self.furniture = True
        self.named_content = not words.isdisjoint(_CONTENT_WORDS)
        self.is_header |= "header" in words

    def step(self) -> str:
        """Return the DOM path segment: the tag and first class (or id), with page-specific numbers masked."""
        return (
            f"{self.tag}.{_SERIAL_NUMBER.sub('#', self.name.lower())}"
            if self.name
            else self.tag
        )


class Page:
    """A parsed HTML page. Tolerates missing, unmatched and truncated tags much as browsers do."""

    def __init__(self, html: str) -> None:
        self._elements = [_Element("body", None)]
        self._blocks: list[tuple[_Element, str]] = []
        self._open = self._elements[:]
        self._open_tags = {}
        self._pending = []
        self._pending_link_chars = 0
        self._in_link = False
        self._skipped_tag, self._skipped_depth = "", 0
        self._headline_seen = False

        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[position:])
        self._end_block()
        self._find_furniture()
        self._candidates = self._score()

    def best_path(self) -> str | None:
        """Return the normalized DOM path of the top-scoring container, or None if the page has no prose."""
        element = max(self._candidates, key=lambda candidate: candidate.score)
        if not element.score:
            return None
        return " ".join(
            reversed([ancestor.step() for ancestor in _self_and_ancestors(element)])
        )

    def main_text(self, paths: Sequence[str] = ()) -> str:
        """Return the non-boilerplate text of the containers at the first matching path in ``paths``.

        Falls back to the page's top-scoring container if no path matches.
        """
        page_best = max(self._candidates, key=lambda candidate: candidate.score)
        content_elements = set(
            _select_article_containers(
                self._at_first_of(paths) or [page_best], page_best
            )
        )
        for element in self._elements:
            if element.parent in content_elements and not element.furniture:
                content_elements.add(element)
        return "\n".join(
            text for owner, text in self._blocks if owner in content_elements
        )

    def _at_first_of(self, paths: Sequence[str]) -> list[_Element]:
        for path in paths:
            segments = path.split(" ")
            depths = {self._elements[0]: 1}
            for element in self._elements:
                depth = depths.get(element.parent)
                if (
                    depth
                    and depth < len(segments)
                    and element.step() == segments[depth]
                ):
                    depths[element] = depth + 1
            if matches := [
                element
                for element in self._candidates
                if depths.get(element) == len(segments)
            ]:
                return matches
        return []

    def _text(self, text: str) -> None:
        if not self._skipped_depth:
            self._pending.append(text := unescape(text))
            if self._in_link:
                self._pending_link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                owner = self._open[-1]
                link_chars = min(self._pending_link_chars, len(text))
                owner.chars += len(text)
                owner.link_chars += link_chars
                owner.prose += len(text) - link_chars
                self._blocks.append((owner, text))
            self._pending, self._pending_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._skipped_tag not in _CONTROL_TAGS:
            self._open_block(tag, attributes)
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif (
            tag in _CONTROL_TAGS
            or tag in _INLINE_CANDIDATE_TAGS
            and _has_boilerplate_attributes(tag, attributes)
        ):
            if not attributes.endswith("/"):
                self._skipped_tag, self._skipped_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._open[-1].links += self._in_link

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_block()
        self._skipped_tag, self._skipped_depth = "", 0
        while self._open[-1].tag in _PARAGRAPH_TAGS or self._open[
            -1
        ].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        parent = self._open[-1]
        if tag == "h1" and parent.in_article and not self._headline_seen:
            # An article's header is boilerplate, so reparent the headline to keep it.
            parent, self._headline_seen = (
                parent.parent if parent.is_header else parent
            ), True
        self._elements.append(element := _Element(tag, parent, attributes))
        self._open.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag == self._skipped_tag:
            self._skipped_depth -= 1
            self._skipped_tag = tag if self._skipped_depth else ""
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS and (
            self._skipped_tag not in _CONTROL_TAGS
            or tag in _BOILERPLATE_TAGS
            and self._open_tags.get(tag)
        ):
            self._end_block()
            self._skipped_tag, self._skipped_depth = "", 0
            while self._open_tags.get(tag) and self._close() != tag:
                pass

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _find_furniture(self) -> None:
        """Flag unlabelled link lists as boilerplate, and clear the flag on wrappers around the main content."""
        page_prose = sum(element.prose for element in self._elements)
        for element in reversed(self._elements[1:]):
            element.has_main |= element.tag == "main"
            element.has_headline |= element.tag == "h1"
            if element.furniture:
                likely_content = (
                    element.tag == "article"
                    or 2 * (element.chars - element.link_chars) > page_prose
                )
                is_wrapper_tag = element.tag in _CONTAINER_TAGS or element.tag == "form"
                element.furniture = not (
                    element.has_main
                    or is_wrapper_tag
                    and element.has_headline
                    and likely_content
                )
            elif (
                element.links >= _MENU_LINKS
                and element.tag not in _PARAGRAPH_TAGS
                and not element.has_headline
            ):
                element.furniture = (
                    element.link_chars > _MENU_LINK_SHARE * element.chars
                )
            if not element.furniture:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.has_main |= element.has_main
                parent.has_headline |= element.has_headline

    def _score(self) -> list[_Element]:
        """Score non-boilerplate containers by non-link text length, discounting text in nested containers."""
        signatures = {self._elements[0]: None}
        for element in self._elements:
            if element.parent in signatures and not element.furniture:
                signatures[element] = (element.parent, element.tag, element.classes)
        signature_counts = Counter(signatures.values())
        child_container_counts = Counter(
            element.parent
            for element in signatures
            if element.tag in _CONTAINER_TAGS and element.chars
        )
        headline_parents = {
            element.parent for element in signatures if element.tag == "h1"
        }

        candidates = []
        for element, signature in reversed(signatures.items()):
            parent, weight = element.parent, 1.0
            if element.tag in _CONTAINER_TAGS or parent is None:
                name_bonus = (
                    _NAME_BONUS if element.named_content or element.tag == "main" else 1
                )
                element.score = element.prose * (
                    _ARTICLE_BONUS if element.tag == "article" else name_bonus
                )
                element.score *= _HEADLINE_BONUS if element in headline_parents else 1
                candidates.append(element)
            if parent and element.tag in _CONTAINER_TAGS:
                # Full weight keeps related content together: article parts, similar siblings, or a headline and its only body.
                has_similar_siblings = signature_counts[signature] > 1 and (
                    element.classes or element.tag == "section"
                )
                is_headline_body = (
                    parent in headline_parents
                    and parent.parent
                    and child_container_counts[parent] == 1
                )
                weight = (
                    1.0
                    if parent.in_article or has_similar_siblings or is_headline_body
                    else _SCORE_PROPAGATION_FACTOR
                )
            if parent:
                parent.prose += weight * element.prose
        return candidates


def _select_article_containers(
    matches: list[_Element], page_best: _Element
) -> list[_Element]:
    """Return all containers matching a path, unless they are unnamed layout cells that the path cannot distinguish.

    In that case, keep the top-scoring match and, if it is inside ``page_best``, any other matches inside ``page_best``.
    """
    best_match = max(matches, key=lambda candidate: candidate.score)
    in_content = (
        best_match.in_article
        or best_match.parent
        and (best_match.parent.named_content or best_match.parent.tag == "main")
    )
    if best_match.name or best_match.tag == "section" or in_content:
        return matches
    content_root = (
        page_best if page_best in _self_and_ancestors(best_match) else best_match
    )
    return [
        element for element in matches if content_root in _self_and_ancestors(element)
    ]


def _has_boilerplate_attributes(tag: str, attributes: str) -> bool:
    is_plain_link = tag == "a" and attributes.count("=") < 2
    return not is_plain_link and _Element(tag, None, attributes).furniture


def _self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.parent
