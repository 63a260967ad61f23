"""Where each short text and link of a page stands, in words that survive any markup.

A place is named by the tags and attributes around a value, by the label in front of it
and, for links, by its number within its block. Nothing here knows what a site calls
its elements, so places can be matched with known values to learn a new layout.
"""

from __future__ import annotations

import pyarrow as pa

from cinecrawl.functions import html_fields

LONGEST_TEXT = 300
LONGEST_LABEL = 40


def _name(element) -> str:
    """Tag and attributes; values that vary from page to page (with digits or slashes) are left out."""
    parts = [
        key if any(c.isdigit() or c == "/" for c in value) else f"{key}={value}"
        for key, value in sorted(element.attrs.items())
    ]
    return f"{element.tag}[{','.join(parts)}]"


def _target(element) -> str | None:
    return next((value for value in element.attrs.values() if "/" in value), None)


def page_places(html: str) -> dict[str, str]:
    """The first value at each place of a page: texts, and link targets under places that start with ``@``."""
    found: dict[str, str] = {}
    label = ""
    # Elements still to visit with their parent's name, their number among its elements and among its links.
    waiting = [(html_fields.parse_html(html), "", 0, 0)]
    while waiting:
        node, above, number, link = waiting.pop()
        if isinstance(node, str):
            text = node.strip()
            if text:
                if len(node) <= LONGEST_TEXT:
                    found.setdefault(f"{above}|{label}", node)
                label = text if text.endswith(":") and len(text) <= LONGEST_LABEL else ""
            continue
        target = _target(node)
        if target is not None:
            found.setdefault(f"@{above}|{link}", target)
        own = _name(node)
        # A link's block is known by its number, a text's element by what holds it.
        inner, children, elements, links = f"{above.rpartition('>')[2]}>{own}", [], 0, 0
        for child in node.children:
            if isinstance(child, str):
                children.append((child, inner, 0, 0))
                continue
            elements += 1
            links += _target(child) is not None
            children.append((child, f"{inner}#{number}" if _target(child) is not None else inner, elements, links))
        waiting.extend(reversed(children))
    return found


def place_batches(batches):
    """``mapInArrow`` body: ``page_key, page_id, fetched_at`` and the places of each page's ``html``."""
    for batch in batches:
        for part in html_fields.html_slices(batch, earliest_only=True):
            places = [list(page_places(html).items()) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in ("page_key", "page_id", "fetched_at")], pa.array(places, pa.map_(pa.string(), pa.string()))],
                names=["page_key", "page_id", "fetched_at", "places"],
            )
