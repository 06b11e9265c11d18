"""Extract the main article from a page after site boilerplate has been removed.

Page-specific content is not always part of the article: reader comments and teasers also vary by
page. They appear in many small containers, whereas an article's paragraphs are siblings that
follow its title.
"""

from tickloom.llm.dom import Block, Element

# A branch with less than this fraction of the longest paragraph run is not an article body.
_MIN_CONTENT_SHARE = 0.3


def extract_article_text(page: Element) -> str:
    """Return the article's text blocks in document order, one per line."""
    return "\n".join(
        block.text for part in _find_article_parts(page) for block in part.blocks()
    )


def _find_article_parts(element: Element) -> list[Element]:
    children = [child for child in element.inner() if any(child.blocks())]
    selected = (
        []
        if element.tag == "article"
        else _find_semantic_articles(children) or _find_body_branches(element, children)
    )
    if not selected:
        return [element]
    parts = [part for child in selected for part in _find_article_parts(child)]
    if any(child.holds("h1") for child in selected):
        return parts
    preceding = children[: children.index(selected[0])]
    return [
        title for child in preceding for title in child.elements() if title.tag == "h1"
    ] + parts


def _find_semantic_articles(children: list[Element]) -> list[Element]:
    """Find branches with ``article`` or ``main`` tags, preferring those with ``h1`` or ``main``.

    If there is no preferred branch and a sibling contains titled text, return an empty list.
    """
    candidates = [child for child in children if child.holds("article", "main")]
    if preferred := [child for child in candidates if child.holds("h1", "main")]:
        return preferred
    return [] if any(map(_holds_titled_text, children)) else candidates


def _find_body_branches(element: Element, children: list[Element]) -> list[Element]:
    """Find the branches containing the article body, or none if it is directly in ``element``."""
    title_index = next(
        (index for index, child in enumerate(children) if child.holds("h1")), 0
    )
    branches = [child for child in children[title_index:] if not child.is_paragraph()]
    if not branches or _is_titled_text(element):
        return []
    run_lengths = {child: _max_run_length(child) for child in branches}
    min_length = _MIN_CONTENT_SHARE * max(run_lengths.values())
    has_titled_text = _holds_titled_text(branches[0])
    if (
        not has_titled_text
        and not branches[0].holds("h1")
        and _paragraph_run_length(element) >= min_length
    ):
        return []
    first = (
        branches[0]
        if has_titled_text
        else next(child for child in branches if run_lengths[child] >= min_length)
    )
    # Titled text may be only the lead. Treat the prose after it as body if it is at least as long.
    next_index = element.children.index(first) + 1
    include_paragraphs = (
        has_titled_text
        and _paragraph_run_length(element, next_index) >= run_lengths[first]
    )

    body_branches = [first]
    signatures = {(first.tag, first.names)}
    for child in element.children[next_index:]:
        if child in run_lengths:
            is_similar = (
                child.tag,
                child.names,
            ) in signatures and _paragraph_run_length(child) == run_lengths[child]
            if (
                is_similar
                or (
                    _body_run_length(child)
                    if has_titled_text
                    else _paragraph_run_length(child)
                )
                >= run_lengths[first]
            ):
                body_branches.append(child)
                signatures.add((child.tag, child.names))
        elif include_paragraphs:
            body_branches.append(_as_article(child))
    return body_branches


def _as_article(paragraph: Element | Block) -> Element:
    """Wrap a paragraph in an ``article`` element so that it is kept intact."""
    article = Element("article")
    article.children.append(paragraph)
    return article


def _is_titled_text(element: Element) -> bool:
    tags = [child.tag for child in element.inner()]
    return "h1" in tags and tags.count("p") > 1


def _holds_titled_text(element: Element) -> bool:
    return any(map(_is_titled_text, element.elements()))


def _max_run_length(element: Element) -> int:
    return max(map(_paragraph_run_length, element.elements()))


def _body_run_length(element: Element) -> int:
    """Return the length of the longest paragraph run that could be an article body.

    Considers ``element``, its child if only one has text, and descendants with several ``p`` tags.
    """
    children = [child for child in element.inner() if any(child.blocks())]
    wrapped_length = _body_run_length(children[0]) if len(children) == 1 else 0
    containers = [
        node
        for node in element.elements()
        if sum(p.tag == "p" for p in node.inner()) > 1
    ]
    return max(
        _paragraph_run_length(element),
        wrapped_length,
        *map(_paragraph_run_length, containers),
    )


def _paragraph_run_length(element: Element, start: int = 0) -> int:
    """Count the non-link characters in sibling paragraphs from child index ``start`` onwards."""
    children = element.children[start:]
    direct_chars = sum(child.unlinked for child in children if type(child) is Block)
    child_elements = [child for child in children if type(child) is Element]
    paragraphs = [
        child for child in child_elements if child.tag != "h1" and child.is_paragraph()
    ]
    return direct_chars + sum(map(Element.unlinked_chars, paragraphs))
