"""A lenient, single-pass HTML parser that builds a tree of containers and their text."""

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)

# HTML tags grouped by their role in text extraction.
_CONTAINERS = frozenset("article body div main section td".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SAME_TAG = frozenset("a dd dt li option td th tr".split())
_ENDS_PARAGRAPH = _CONTAINERS | frozenset(
    "aside blockquote dl figure footer form h1 h2 h3 h4 h5 h6 header nav ol p pre table ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
# Classes with these prefixes describe nearby elements or the topic, not the element's own role.
_IGNORED_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Fraction of a child's score added to its parent, so a child with most of the text scores higher.
_SCORE_DECAY = 0.8
# Multipliers applied to a container's total text weight when its markup indicates main content.
_SEMANTIC_TAG_BOOSTS = {"article": 1.5, "main": 1.1}
_HEADLINE_BOOST = 1.05


@dataclass(slots=True, eq=False)
class Element:
    """A container or boilerplate (``furniture``) node. ``path_id`` is a hash of its full path."""

    parent: "Element | None"
    tag: str
    step: str
    path_id: int
    furniture: bool = False
    headline: bool = False
    weight: float = 0.0
    linked: int = 0
    score: float = 0.0

    def is_teaser(self) -> bool:
        """Return whether most of the element's text is link text."""
        return self.linked > self.weight

    def path(self) -> str:
        """Return the path from the root, such as ``body>div.post>article``."""
        steps, element = [], self
        while element.parent:
            steps.append(element.step)
            element = element.parent
        return ">".join(reversed(steps))


class Outline:
    """The scored, non-boilerplate containers of a page, with parents before children."""

    def __init__(self, markup: str):
        self._elements = [Element(None, "", "", 0)]
        self._runs: list[tuple[Element, str]] = []
        self._read(markup)
        self._mark_furniture()
        self.containers = [
            element for element in self._elements if not element.furniture
        ]
        self._score()

    def best(self) -> Element:
        """Return the highest-scoring container, preferring the outermost on ties."""
        return max(self.containers, key=lambda container: container.score)

    def text(self, selected: list[Element]) -> str:
        """Return the selected containers' text in document order, with whitespace collapsed."""
        included = set(selected)
        for container in self.containers:
            if container.parent in included:
                included.add(container)
        runs = (
            html.unescape(run) if element in included else " "
            for element, run in self._runs
        )
        return " ".join("".join(runs).split())

    def _read(self, markup: str) -> None:
        # The stack pairs each open tag with the element that its text is assigned to.
        stack = [("", self._elements[0])]
        open_tags = Counter()
        position = 0

        def close_tag(tag: str) -> None:
            remaining = open_tags[tag] - 1
            while open_tags[tag] > remaining >= 0:
                open_tags[stack.pop()[0]] -= 1

        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(
                    stack[-1][1], markup[position : match.start()], open_tags["a"] > 0
                )
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag not in _INLINE:
                self._runs.append((stack[-1][1], " "))
            if closing or tag in _CLOSED_BY_SAME_TAG and stack[-1][0] == tag:
                close_tag(tag)
            if closing or tag in _VOID or tag == "svg" and attributes.endswith("/"):
                continue
            if tag in _ENDS_PARAGRAPH:
                close_tag("p")
            stack.append(
                (
                    tag,
                    self._open(stack[-1][1], tag, attributes, open_tags["article"] > 0),
                )
            )
            open_tags[tag] += 1
        self._add_text(stack[-1][1], markup[position:], open_tags["a"] > 0)

    def _add_text(self, element: Element, run: str, in_link: bool) -> None:
        self._runs.append((element, run))
        if in_link:
            element.linked += len(run.strip())
        else:
            element.weight += len(run.strip())

    def _open(
        self, parent: Element, tag: str, raw_attrs: str, in_article: bool
    ) -> Element:
        attrs = {
            m[0].lower(): "".join(m[1:]).lower() for m in _ATTRIBUTE.findall(raw_attrs)
        }
        is_boilerplate = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and in_article
        )
        if attrs and tag not in ("html", "body"):
            is_boilerplate = is_boilerplate or _has_boilerplate_marker(attrs)
        if attrs.get("role") == "main":
            tag = "main"
        parent.headline |= tag == "h1"
        if not is_boilerplate and tag not in _CONTAINERS:
            return parent
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
        step = ".".join([tag, *sorted(set(re.sub(r"\d+", "*", names).split()))])
        path_id = xxhash.xxh64_intdigest(step.encode(), parent.path_id) >> 1
        self._elements.append(Element(parent, tag, step, path_id, is_boilerplate))
        return self._elements[-1]

    def _mark_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants.

        The flag is first cleared on wrappers of ``main`` or of an article with a headline.
        """
        wrappers = set()
        for element in reversed(self._elements):
            is_main_content = (
                element.tag == "main" or element.tag == "article" and element.headline
            )
            if is_main_content and not element.furniture or element in wrappers:
                if element.tag in _CONTAINERS or element.tag == "form":
                    element.furniture = False
                    wrappers.add(element.parent)
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture

    def _score(self) -> None:
        for container in self.containers:
            container.score = container.weight
        for container in reversed(self.containers):
            if container.parent:
                container.parent.weight += container.weight
                container.parent.linked += container.linked
                container.parent.score += _SCORE_DECAY * container.score
            boost = _SEMANTIC_TAG_BOOSTS.get(
                container.tag, _HEADLINE_BOOST if container.headline else 0
            )
            container.score = max(container.score, boost * container.weight)


def _has_boilerplate_marker(attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        return True
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    relevant_names = [
        name for name in names if not name.startswith(_IGNORED_CLASS_PREFIXES)
    ]
    words = re.findall("[a-z]+", " ".join(relevant_names))
    return "header" in relevant_names or not _BOILERPLATE_WORDS.isdisjoint(words)
