"""Resolve element visibility and display type from a page's markup and embedded CSS."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

from hireloom.llm.html_tree import BLOCK_TAGS, RAW_TEXT_TAGS, Element, Page

# Tag groups, based on the default style sheet in the HTML standard.
NON_RENDERED_TAGS = RAW_TEXT_TAGS - {"textarea", "xmp"} | {
    "audio",
    "datalist",
    "rp",
    "template",
    "video",
}
PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]+)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_ATTRIBUTE_SELECTOR = re.compile(
    r"""\[\s*+([\w-]++)\s*+(?:(=)\s*+(["']?)([\w-]*+)\3\s*+)?]"""
)
_SIMPLE_SELECTOR = r"[.#]?[\w-]++|\*|\[[\w=-]++]"
_SELECTOR_CONDITION = re.compile(rf"({_SIMPLE_SELECTOR})|:not\(({_SIMPLE_SELECTOR})\)")
_SELECTOR_LIST_ITEM = re.compile(r"(?:[^,(]|\([^)]*+\)?)++")
_SELECTOR_STEP = re.compile(r"([^\s>]+)\s*(>?)")
_SCREEN_MEDIA_QUERY = re.compile(r"(?:only\s+)?(?:all|screen)|", re.IGNORECASE)
# Specificity of id, class and attribute selectors and of inline styles; a type selector counts 1.
_SPECIFICITY_WEIGHTS = {"#": 10**6, ".": 10**3, "[": 10**3, "*": 0}
_INLINE_SPECIFICITY = 10**9

# A set of simple selectors: ``*``, ``tag``, ``.class``, ``#id``, ``[name]`` and ``[name=value]``.
SimpleSelectors = frozenset[str]


class Style(NamedTuple):
    """An element's computed style and its partially matched selectors.

    ``for_children`` and ``for_descendants`` hold the ids of the selector steps matched so far,
    split by whether the next step must match a child or any descendant. This avoids walking each
    element's ancestors.
    """

    display: str = "block"
    visibility: str = "visible"
    white_space: str = "normal"
    for_children: frozenset[int] = frozenset()
    for_descendants: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    """A compound selector, and whether it is followed by a child combinator (``>``)."""

    has: SimpleSelectors
    lacks: SimpleSelectors
    direct: bool

    def fits(self, selectors: SimpleSelectors) -> bool:
        return self.has <= selectors and self.lacks.isdisjoint(selectors)


def _parse_declarations(css: str) -> list[tuple[bool, str, str]]:
    matches = _DECLARATION.findall(css.lower())
    return [
        (bool(important), name.replace("-", "_"), value)
        for name, value, important in matches
    ]


def _get_simple_selectors(element: Element) -> SimpleSelectors:
    attributes = element.attributes
    classes = (f".{name}" for name in attributes.get("class", "").split())
    attr_selectors = (
        s for k, v in attributes.items() for s in (f"[{k}]", f"[{k}={v}]")
    )
    return frozenset(
        {"*", element.tag, f"#{attributes.get('id', '')}", *classes, *attr_selectors}
    )


def _parse_selector(selector: str) -> list[_SelectorStep]:
    """Parse a selector into steps, outermost first. Return an empty list if it is unsupported."""
    normalized = _ATTRIBUTE_SELECTOR.sub(
        lambda m: f"[{m[1].lower()}{m[2] or ''}{m[4] or ''}]", selector
    )
    steps = []
    for compound, combinator in _SELECTOR_STEP.findall(normalized):
        if _SELECTOR_CONDITION.sub("", compound):
            return []
        required, negated = (
            frozenset(
                name if name[0] in _SPECIFICITY_WEIGHTS else name.lower()
                for name in names
                if name
            )
            for names in zip(*_SELECTOR_CONDITION.findall(compound), strict=True)
        )
        steps.append(_SelectorStep(required, negated, bool(combinator)))
    return steps


def _specificity(name: str) -> int:
    return _SPECIFICITY_WEIGHTS.get(name[0], 1)


def _matches_all_screens(media: str) -> bool:
    return any(
        _SCREEN_MEDIA_QUERY.fullmatch(query.strip()) for query in media.split(",")
    )


def _iter_applicable_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each rule that applies to screens of any size."""
    parts = re.split(r"([{}])", _COMMENT.sub("", css))
    # Stack of open blocks: each block's prelude, and whether the rules directly inside it apply.
    blocks = [("", True)]
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_screen_media = prelude[:6].lower() == "@media" and _matches_all_screens(
                prelude[6:]
            )
            blocks.append((prelude, blocks[-1][1] and is_screen_media))
        elif len(blocks) > 1:
            selectors, _ = blocks.pop()
            if blocks[-1][1]:
                yield selectors, text


class StyleSheet:
    """A page's CSS rules that match on the ``SimpleSelectors`` of elements and their ancestors.

    ``body`` is the initial style. It is always visible, since a page that hides all of its content
    only does so until its scripts have run.
    """

    def __init__(self, page: Page):
        self._step_numbers = count()
        self._rules: dict[str, list[tuple]] = defaultdict(list)
        sources = (css for media, css in page.styles if _matches_all_screens(media))
        rules = chain.from_iterable(map(_iter_applicable_rules, sources))
        for order, (selectors, rule_body) in enumerate(rules):
            if declarations := [
                ((order, i), *d) for i, d in enumerate(_parse_declarations(rule_body))
            ]:
                for steps in filter(
                    None, map(_parse_selector, _SELECTOR_LIST_ITEM.findall(selectors))
                ):
                    self._add_rule(steps, declarations)
        root_style, _ = self._match(page.root, Style())
        self.body, _ = self._match(page.body, root_style)

    def _add_rule(self, steps: list[_SelectorStep], declarations: list[tuple]) -> None:
        """Index each step of a rule by its most specific required simple selector."""
        specificity = sum(
            _specificity(name) for step in steps for name in step.has | step.lacks
        )
        weighted = [
            (important, specificity, order, *rest)
            for order, important, *rest in declarations
        ]
        prev_id = None
        for step in steps:
            key = max(step.has, key=_specificity, default="*")
            step_id = next(self._step_numbers)
            self._rules[key].append(
                (step, prev_id, step_id, weighted if step is steps[-1] else [])
            )
            prev_id = step_id

    def _match(self, element: Element, parent: Style) -> tuple[Style, list[tuple]]:
        """Return a default style with the steps matched so far, and the matching declarations."""
        selectors = _get_simple_selectors(element)
        inherited = parent.for_descendants
        child_steps = set()
        descendant_steps = set()
        matched_declarations = []
        for key in selectors:
            for step, prev_id, step_id, declarations in self._rules.get(key, ()):
                is_active = (
                    prev_id is None
                    or prev_id in parent.for_children
                    or prev_id in inherited
                )
                if is_active and step_id not in inherited and step.fits(selectors):
                    matched_declarations += declarations
                    if not declarations:
                        (child_steps if step.direct else descendant_steps).add(step_id)
        merged_steps = inherited | descendant_steps if descendant_steps else inherited
        return (
            Style(for_children=frozenset(child_steps), for_descendants=merged_steps),
            matched_declarations,
        )

    def style(self, element: Element, parent: Style) -> Style:
        """Compute an element's style: inherited, default, then declared values in cascade order."""
        tag, attributes = element.tag, element.attributes
        display = (
            "block"
            if tag in BLOCK_TAGS or tag in PREFORMATTED_TAGS or tag == "option"
            else "inline"
        )
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            display = "none"
        parsed = enumerate(_parse_declarations(attributes.get("style", "")))
        inline = [
            (important, _INLINE_SPECIFICITY, (0, i), name, value)
            for i, (important, name, value) in parsed
        ]
        match_state, declarations = (
            self._match(element, parent) if self._rules else (parent, [])
        )
        white_space = "pre" if tag in PREFORMATTED_TAGS else parent.white_space
        style = Style(
            display,
            parent.visibility,
            white_space,
            match_state.for_children,
            match_state.for_descendants,
        )
        for *_, name, value in sorted(inline + declarations):
            style = style._replace(
                **{name: getattr(parent, name) if value == "inherit" else value}
            )
        return style

    def shown(
        self, parent: Element, style: Style
    ) -> Iterator[tuple[Element | str, Style]]:
        """Yield each rendered child with its computed style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed and style.visibility not in ("hidden", "collapse"):
                    yield child, style
            elif child.tag not in NON_RENDERED_TAGS and (
                not is_collapsed or child.tag == "summary"
            ):
                child_style = self.style(child, style)
                if child_style.display != "none":
                    yield child, child_style
