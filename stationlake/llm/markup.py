"""Parses an HTML page, hashes every subtree and extracts the article text."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import xxhash

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Short parts of a larger structure, which can legitimately repeat across many articles.
_FRAGMENT_TAGS = _HEADING_TAGS | {
    "li",
    "dt",
    "dd",
    "tr",
    "td",
    "th",
    "thead",
    "caption",
}
_BLOCK_TAGS = _FRAGMENT_TAGS | set(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure"
    " footer form header hgroup hr main menu nav ol p pre section summary table tbody tfoot"
    " ul".split()
)
# Blocks whose inline elements are part of the running text.
_TEXT_BLOCK_TAGS = _FRAGMENT_TAGS | {"p", "blockquote", "pre", "figcaption"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Words in a class, id or role attribute that indicate boilerplate.
_COMMENT_HINTS = {
    "comment",
    "comments",
    "disqus",
    "related",
    "replies",
    "reply",
    "teaser",
}
_BOILERPLATE_HINTS = _COMMENT_HINTS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr header"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-z]))[^>]*>?
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe an element's state rather than its role: `has-sidebar`, `comments-open`.
_MODIFIER = re.compile(
    r"(?:\A|[-_])(?:has|with|without|no)[-_A-Z]|comments?[-_](?:open|closed|enabled|disabled)\Z"
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
_MAX_LINK_SHARE = 0.8
_MIN_ARTICLE_SHARE = 0.2


class Element:
    """An HTML element. `size` and `link_size` count non-boilerplate characters in its subtree."""

    __slots__ = (
        "tag",
        "hints",
        "is_main",
        "is_hidden",
        "is_wrapper",
        "children",
        "digest",
        "size",
        "link_size",
        "has_title",
        "has_content",
        "is_furniture",
    )

    def __init__(self, tag: str, attributes: str = ""):
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        raw_labels = " ".join(
            attrs.get(name, "").strip("\"'") for name in ("class", "id", "role")
        )
        labels = " ".join(
            label for label in raw_labels.split() if not _MODIFIER.search(label)
        )
        self.tag, self.is_wrapper = tag, False
        self.is_main = tag == "main" or attrs.get("role", "").strip("\"'") == "main"
        self.hints = {
            word.lower() for word in _HINT_WORD.findall(labels)
        } & _BOILERPLATE_HINTS
        style = attrs.get("style", "").replace(" ", "").lower()
        self.is_hidden = (
            tag in _NON_TEXT_TAGS or "hidden" in attrs or "display:none" in style
        )
        self.children: list[Element | str] = []

    def elements(self) -> list["Element"]:
        return [child for child in self.children if not isinstance(child, str)]


class Page:
    """A parsed HTML page, with unclosed tags resolved as a browser would."""

    def __init__(self, source: str):
        elements = _parse(source)
        for element in reversed(elements):
            _summarize(element)
        self._root = elements[0]
        content = _find_semantic_content(self._root)
        if wrapper := _find_misclassified_wrapper(content or self._root):
            wrapper.is_wrapper = True
            for element in reversed(elements):
                _summarize(element)
            content = _find_semantic_content(self._root)
        self._body = content or _find_title_container(self._root)
        self._is_marked = bool(content)

    def subtree_hashes(self) -> list[int]:
        """Return the sorted, distinct hashes of all non-boilerplate blocks that contain text."""
        blocks = (
            element
            for element in _iter_visible_elements(self._root)
            if element.tag in _BLOCK_TAGS
        )
        return sorted({block.digest for block in blocks if block.size})

    def text(self, template_hashes: frozenset[int] = frozenset()) -> str:
        """Return the article's text blocks in document order, separated by blank lines."""

        def should_drop(element: Element) -> bool:
            is_menu = (
                not self._is_marked
                and element.link_size > _MAX_LINK_SHARE * element.size
            )
            return (
                is_menu or element.digest in template_hashes
            ) and self._may_be_template(element)

        blocks, stack = [[]], [self._body]
        while stack:
            node = stack.pop()
            if node is None:
                blocks.append([])
            elif isinstance(node, str):
                blocks[-1].append(node)
            else:
                separator = [None] if node.tag in _BLOCK_TAGS else []
                children = (
                    []
                    if node.is_furniture or should_drop(node)
                    else node.children[::-1]
                )
                stack += separator + children + separator
        return "\n\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _may_be_template(self, element: Element) -> bool:
        if element.tag not in _BLOCK_TAGS or element is self._body or not element.size:
            return False
        return not (self._is_marked and element.tag in _FRAGMENT_TAGS)


def _parse(source: str) -> list[Element]:
    """Parse HTML and return all elements in document order, starting with the root."""
    elements = [Element("")]
    # Track the depths of open elements by tag, so that end tags never have to search the stack.
    stack = elements[:]
    depths = defaultdict(list)
    offset = 0

    def innermost_depth(tags: set[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close(tags: set[str], scope_tags: set[str]) -> None:
        if (depth := innermost_depth(tags)) and (
            depth == len(stack) - 1 or depth >= innermost_depth(scope_tags)
        ):
            while len(stack) > depth:
                depths[stack.pop().tag].pop()

    def add_text(text: str) -> None:
        if text:
            stack[-1].children.append(html.unescape(_OVERSIZED_CHAR_REF.sub("�", text)))

    for match in _MARKUP.finditer(source):
        add_text(source[offset : match.start()])
        offset, tag = match.end(), (match["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if tag == "br":
            add_text(" ")
        elif match["end"] and (tag != "p" or depths["p"]):
            scope_tags = (
                set() if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else _BLOCK_TAGS
            )
            close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, scope_tags)
        else:
            if tag in _BLOCK_TAGS:
                close({"p"}, _NON_TEXT_TAGS)
            if tag in _IMPLIED_END_TAGS:
                close(*_IMPLIED_END_TAGS[tag])
            element = Element(tag, match["attributes"])
            stack[-1].children.append(element)
            elements.append(element)
            # An unmatched `</p>` is treated as an empty paragraph.
            is_empty = match["end"] or (
                element.is_hidden and match["attributes"].endswith("/")
            )
            if tag not in _VOID_TAGS and not is_empty:
                depths[tag].append(len(stack))
                stack.append(element)
    add_text(source[offset:])
    return elements


def _summarize(element: Element) -> None:
    """Compute sizes, flags and hash from the children. The hash ignores attributes and whitespace."""
    hasher = xxhash.xxh64(element.tag.encode())
    element.size = element.link_size = 0
    element.has_title = element.tag == "h1"
    element.has_content = element.is_main or element.is_wrapper
    _restore_inline_text(element)
    for child in element.children:
        if isinstance(child, str):
            chars = "".join(child.split())
            hasher.update(chars.encode())
            element.size += len(chars)
        elif not child.is_furniture:
            hasher.update(child.digest.to_bytes(8, signed=True))
            element.size += child.size
            element.link_size += child.link_size
            element.has_title |= child.has_title
            element.has_content |= child.has_content
    element.digest = int.from_bytes(hasher.digest(), signed=True)
    if element.tag == "a":
        element.link_size = element.size
    if element.tag == "article":
        _restore_headline(element)
        _hide_replies(element)
        element.has_content |= element.has_title
    element.is_furniture = element.is_hidden or _is_boilerplate(element)


def _is_boilerplate(element: Element) -> bool:
    """Check the tag and hints for boilerplate. Headings and main content wrappers are exempt."""
    if element.has_content or element.tag in _HEADING_TAGS:
        return False
    if element.tag == "article":
        return bool(element.hints & _COMMENT_HINTS)
    return element.tag in _BOILERPLATE_TAGS or bool(element.hints)


def _restore_inline_text(element: Element) -> None:
    """Keep visible inline elements in running text, even if they have boilerplate hints."""
    inline = [e for e in element.elements() if e.hints and e.tag not in _BLOCK_TAGS]
    texts = (child.strip() for child in element.children if isinstance(child, str))
    if inline and (element.tag in _TEXT_BLOCK_TAGS or any(texts)):
        for child in inline:
            child.is_furniture = child.is_hidden


def _find_misclassified_wrapper(scope: Element) -> Element | None:
    """Find a form or boilerplate-hinted block with the title and more text than the rest of `scope`.

    A form needs no title if `scope` is a whole page with no other text outside links.
    """
    has_no_text = not scope.tag and scope.size == scope.link_size
    candidates, stack = [], scope.elements()
    while stack:
        element = stack.pop()
        is_form = element.tag == "form"
        if element.is_hidden or element.hints & _COMMENT_HINTS:
            continue
        if is_form or element.tag not in _BOILERPLATE_TAGS:
            stack += element.elements()
            if element.is_furniture and (
                element.has_title or (is_form and has_no_text)
            ):
                candidates.append(element)
    largest = max(
        [scope, *candidates], key=lambda element: element.size - element.link_size
    )
    blocks = (
        e
        for e in _iter_visible_elements(largest)
        if e is not largest and e.tag in _BLOCK_TAGS and e.size
    )
    return (
        largest
        if largest is not scope and any(e.tag not in _HEADING_TAGS for e in blocks)
        else None
    )


def _restore_headline(article: Element) -> None:
    """Keep the headings in an article's own header and drop the rest of that header."""
    for header in article.elements():
        if header.is_furniture and (
            header.tag == "header" or header.hints == {"header"}
        ):
            header.children = [
                node
                for node in _iter_visible_elements(header)
                if node.tag in _HEADING_TAGS
            ]
            header.is_furniture = header.is_hidden
            article.has_title |= header.has_title


def _hide_replies(article: Element) -> None:
    """Treat untitled articles nested in a titled one as comments, and mark them as boilerplate."""
    stack = article.elements()
    nested_articles = []
    has_own_title = False
    while stack:
        if (element := stack.pop()).tag == "article":
            nested_articles.append(element)
        else:
            has_own_title |= element.tag == "h1"
            stack += element.elements()
    for reply in nested_articles if has_own_title else ():
        reply.is_furniture |= not reply.has_title


def _iter_visible_elements(root: Element) -> Iterator[Element]:
    """Yield `root` and its descendants in document order, skipping boilerplate subtrees."""
    stack = [root]
    while stack:
        yield (element := stack.pop())
        stack += [
            child for child in reversed(element.elements()) if not child.is_furniture
        ]


def _find_semantic_content(root: Element) -> Element | None:
    """Return the primary article (first on ties) with its continuations, or else the main element."""
    main = next(
        (element for element in _iter_visible_elements(root) if element.is_main), None
    )
    scope = main or root
    articles = [
        element for element in _iter_visible_elements(scope) if element.tag == "article"
    ]
    best = max(
        articles, key=lambda article: (article.has_title, article.size), default=None
    )
    if best and (best.has_title or best.size >= _MIN_ARTICLE_SHARE * scope.size):
        return (
            _merge_sibling_articles(best, scope)
            if len(articles) > 1 or not best.has_title
            else best
        )
    return main


def _merge_sibling_articles(article: Element, scope: Element) -> Element:
    """Merge `article` with its sibling articles, except those whose heading links to another page.

    If the article has no title, a sibling `h1` is included as its title.
    """

    def should_merge(element: Element) -> bool:
        heading_links = (
            e.tag in _HEADING_TAGS and e.link_size
            for e in _iter_visible_elements(element)
        )
        is_title = element.tag == "h1" and not article.has_title
        return (
            element is article
            or is_title
            or (element.tag == "article" and not any(heading_links))
        )

    parents = (
        element
        for element in _iter_visible_elements(scope)
        if article in element.children
    )
    merged = Element("div")
    merged.children = list(
        filter(should_merge, next((p.elements() for p in parents), [article]))
    )
    _summarize(merged)
    return merged if len(merged.children) > 1 else article


def _find_title_container(root: Element) -> Element:
    """Find the innermost element with the title, multiple children and most of the non-link text."""
    containers = (
        element
        for element in _iter_visible_elements(root)
        if element.has_title
        and len(element.elements()) > 1
        and 2 * (element.size - element.link_size) > root.size - root.link_size
    )
    return [root, *containers][-1]
