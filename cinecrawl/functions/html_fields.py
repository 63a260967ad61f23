"""Raw field extraction from one HTML page.

This is the only per-row Python in the library. Spark's ``xpath()`` needs
well-formed XML, and crawled pages are not (unclosed ``<br>`` and ``<p>``,
missing closing tags, markup inside comments and scripts). The helper builds
a light element tree with the standard library's ``html.parser`` and answers
the handful of structural selectors the jobs need; person pages, which can be
very long, are read without a tree. Every value it returns is
raw text or raw hrefs; all cleaning and typing happens afterwards in Spark
column expressions (see :mod:`cinecrawl.functions.fields`).

``extract_batches`` is the Arrow entry point used with ``DataFrame.mapInArrow``.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

from cinecrawl.functions.batches import batch_slices

# Elements that never have children.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML "close a p element" rule).
P_CLOSING_TAGS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "table ul".split()
)
# Elements that stop the search for an open <p>.
P_SCOPE_BOUNDARIES = frozenset(
    "applet caption html table td th marquee object template button".split()
)
# Elements whose text is never selected; dropping it keeps big scripts cheap.
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Element:
    """A tag with attributes and an ordered list of children (elements or text)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def elements(self):
        return [c for c in self.children if isinstance(c, Element)]

    def child_elements(self, tag: str):
        return [c for c in self.children if isinstance(c, Element) and c.tag == tag]

    def own_texts(self):
        return [c for c in self.children if isinstance(c, str)]

    def first_own_text(self):
        for c in self.children:
            if isinstance(c, str):
                return c
        return None


def _first_text_in_order(node: Element):
    """First text node inside ``node`` in document order, or None."""
    stack = list(reversed(node.children))
    while stack:
        c = stack.pop()
        if isinstance(c, str):
            return c
        stack.extend(reversed(c.children))
    return None


class _OpenElements(HTMLParser):
    """Follows which elements are open; ``add_element`` says what to keep of each.

    ``open_counts`` counts open elements per tag, so an end tag or a
    ``<p>``-closing start tag with nothing to close costs O(1) instead of a scan
    of the whole stack (pages with thousands of unclosed elements would
    otherwise take quadratic time)."""

    def __init__(self, root):
        super().__init__(convert_charrefs=True)
        self.root = root
        self.stack = [root]
        self.open_counts: dict = {}

    def add_element(self, tag: str, attrs: list):
        """The new last child of the innermost open element."""
        raise NotImplementedError

    def read(self, html: str):
        """Parse ``html``; never raises.

        Should the standard parser still give up on some markup, what was found up
        to that point is kept, so one bad page yields missing fields rather than a
        failed task.
        """
        try:
            self.feed(html)
            self.close()
        except (AssertionError, ValueError, IndexError, RecursionError):
            pass
        return self

    def _pop_to(self, i: int):
        for node in self.stack[i:]:
            self.open_counts[node.tag] -= 1
        del self.stack[i:]

    def _close_p(self):
        if not self.open_counts.get("p"):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                self._pop_to(i)
                return
            if tag in P_SCOPE_BOUNDARIES:
                return

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSING_TAGS:
            self._close_p()
        node = self.add_element(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        if tag in P_CLOSING_TAGS:
            self._close_p()
        self.add_element(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open_counts.get(tag):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def parse_marked_section(self, i, report=1):
        # The standard parser raises on a marked section it does not know (a
        # truncated "<![CDATA[" for one); HTML treats such text as a bogus
        # comment that ends at the next ">", so skip it the same way.
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i + 3)
            return -1 if end < 0 else end + 1


def _attributes(attrs: list) -> dict:
    return {k: (v if v is not None else "") for k, v in attrs}


class _TreeBuilder(_OpenElements):
    """Builds the element tree."""

    def __init__(self):
        super().__init__(Element("#document", {}, None))

    def add_element(self, tag, attrs):
        parent = self.stack[-1]
        node = Element(tag, _attributes(attrs), parent)
        parent.children.append(node)
        return node

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.tag in RAW_TEXT_TAGS:
            return
        children = parent.children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(html: str) -> Element:
    """The element tree of ``html``; never raises."""
    return _TreeBuilder().read(html).root


def iter_elements(root: Element):
    """All elements in document order."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node is not root:
            yield node
        for c in reversed(node.children):
            if isinstance(c, Element):
                stack.append(c)


class _Positions:
    """Position of each child within its parent, computed once per parent on first use."""

    def __init__(self):
        self._by_parent: dict = {}

    def index(self, node: Element) -> int:
        parent = node.parent
        table = self._by_parent.get(id(parent))
        if table is None:
            table = self._by_parent[id(parent)] = {id(c): i for i, c in enumerate(parent.children)}
        return table[id(node)]


def _has(el: Element, attr: str, value: str) -> bool:
    return el.attrs.get(attr) == value


def _hrefs(elements) -> list:
    return [a.attrs["href"] for a in elements if "href" in a.attrs]


def _nth_div(el: Element, n: int):
    divs = el.child_elements("div")
    return divs[n - 1] if len(divs) >= n else None


def _text_after_label(elements, label: str, positions: "_Positions | None" = None):
    """First text after an ``h4`` whose first own text contains ``label``.

    Looks through the h4's following siblings in order and returns the first
    text node found in them (a sibling text node, or the first text inside a
    sibling element), even if it is blank.
    """
    positions = positions or _Positions()
    for h4 in elements:
        if h4.tag != "h4":
            continue
        first = h4.first_own_text()
        if first is None or label not in first:
            continue
        siblings = h4.parent.children
        idx = positions.index(h4)
        for sib in siblings[idx + 1:]:
            if isinstance(sib, str):
                return sib
            found = _first_text_in_order(sib)
            if found is not None:
                return found
    return None


def title_fields(root: Element) -> dict:
    elements = list(iter_elements(root))
    positions = _Positions()
    name = rating = year = None
    rated = False
    times: list = []
    director_hrefs: list = []
    cast_hrefs: list = []
    for el in elements:
        tag = el.tag
        if tag == "div" and _has(el, "class", "title_wrapper"):
            if name is None:
                for h1 in el.child_elements("h1"):
                    text = h1.first_own_text()
                    if text is not None:
                        name = text
                        break
        elif tag == "span" and _has(el, "itemprop", "ratingValue"):
            if not rated:  # the first such element decides, even if it is empty
                rated, rating = True, el.first_own_text()
        elif tag == "time":
            times.extend(el.own_texts())
        if _has(el, "id", "titleYear") and year is None:
            for a in el.child_elements("a"):
                text = a.first_own_text()
                if text is not None:
                    year = text
                    break
        if tag == "div" and _has(el, "class", "plot_summary_wrapper"):
            block = _nth_div(el, 1)
            if block is not None:
                director_block = _nth_div(block, 2)
                if director_block is not None:
                    director_hrefs.extend(_hrefs(director_block.child_elements("a")))
                cast_block = _nth_div(block, 4)
                if cast_block is not None:
                    cast_hrefs.extend(_hrefs(cast_block.child_elements("a")))
    return {
        "title_name": name,
        "rating_text": rating,
        "year_text": year,
        "gross_text": _text_after_label(elements, "Gross:", positions),
        "ratio_text": _text_after_label(elements, "Aspect Ratio:", positions),
        "time_texts": times,
        "director_hrefs": director_hrefs,
        "cast_hrefs": cast_hrefs,
    }


class _OpenElement:
    """An open element of a person page: its tag, its last ``div`` so far and the links in its rows."""

    __slots__ = ("tag", "last_div", "row_hrefs")

    def __init__(self, tag: str):
        self.tag = tag
        self.last_div: _OpenElement | None = None
        self.row_hrefs: list = []


class _PersonReader(_OpenElements):
    """Reads a person's name and directed titles while the page is parsed.

    A filmography can list a large part of all titles, and a tree of such a page takes
    over ten times its size. Only the row links of ``div`` elements that may still stand
    before the head of the directing credits are kept here.
    """

    def __init__(self):
        super().__init__(_OpenElement("#document"))
        self.name: str | None = None
        self.name_element: _OpenElement | None = None
        self.directed: list = []

    def add_element(self, tag, attrs):
        stack = self.stack
        parent = stack[-1]
        node = _OpenElement(tag)
        if parent is self.name_element and self.name:
            self.name_element = None  # the name is the first text only
        if tag == "a":
            # A row's links stand in div > div > b.
            if parent.tag == "b" and len(stack) > 3 and stack[-2].tag == stack[-3].tag == "div":
                href = _attributes(attrs).get("href")
                if href is not None:
                    stack[-3].row_hrefs.append(href)
        elif tag == "div":
            if parent.last_div is not None and _attributes(attrs).get("id") == "filmo-head-director":
                self.directed.extend(parent.last_div.row_hrefs)
            parent.last_div = node
        elif tag == "span" and self.name is None and _attributes(attrs).get("class") == "itemprop":
            self.name, self.name_element = "", node
        return node

    def handle_data(self, data):
        if self.stack[-1] is self.name_element:
            self.name += data


def person_fields(html: str) -> dict:
    page = _PersonReader().read(html)
    return {"person_name": page.name, "directed_hrefs": page.directed}


def listing_fields(root: Element) -> dict:
    title_hrefs: list = []
    next_href = None
    for el in iter_elements(root):
        if el.tag == "h3" and _has(el, "class", "lister-item-header"):
            title_hrefs.extend(_hrefs(el.child_elements("a")))
        elif el.tag == "a" and next_href is None and _has(el, "class", "lister-page-next next-page"):
            next_href = el.attrs.get("href")
    return {"title_hrefs": title_hrefs, "next_href": next_href}


FIELD_EXTRACTORS = {
    "title": lambda html: title_fields(parse_html(html)),
    "person": person_fields,
    "listing": lambda html: listing_fields(parse_html(html)),
}

STRING_FIELDS = (
    "title_name", "rating_text", "year_text", "gross_text", "ratio_text",
    "person_name", "next_href",
)
LIST_FIELDS = ("time_texts", "director_hrefs", "cast_hrefs", "directed_hrefs", "title_hrefs")

FIELDS_ARROW_SCHEMA = pa.schema(
    [pa.field(name, pa.string()) for name in STRING_FIELDS]
    + [pa.field(name, pa.list_(pa.string())) for name in LIST_FIELDS]
)


def page_fields(kind: str, html: str | None) -> dict:
    """Raw fields of one page of the given kind; unknown kinds and NULL html give none."""
    extractor = FIELD_EXTRACTORS.get(kind)
    if extractor is None or html is None:
        return {}
    return extractor(html)


def earliest_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of ``batch`` that are the earliest (fetched_at, then page_id) for their page_key.

    A row that is not the earliest of its key within one batch can never be
    the earliest overall, so it need not be parsed when only the chosen fetch
    per page is wanted.
    """
    keys = batch.column("page_key").to_pylist()
    times = batch.column("fetched_at").to_pylist()
    ids = batch.column("page_id").to_pylist()
    best: dict = {}
    for i, key in enumerate(keys):
        order = (times[i] is None, times[i], ids[i])
        current = best.get(key)
        if current is None or order < current[0]:
            best[key] = (order, i)
    if len(best) == len(keys):
        return batch
    return batch.take(pa.array(sorted(i for _, i in best.values()), type=pa.int64()))


def html_slices(batch: pa.RecordBatch, earliest_only: bool = False):
    """``batch`` in pieces of a few MB of html, with ``earliest_only`` just its :func:`earliest_rows`.

    These are chosen on the short columns, so the html of a whole batch is never copied.
    """
    column = batch.schema.get_field_index("html")
    if not earliest_only:
        yield from batch_slices(batch, column)
        return
    rows = pa.array(range(batch.num_rows), type=pa.int64())
    short = batch.select(["page_key", "fetched_at", "page_id"]).append_column("row", rows)
    chosen = set(earliest_rows(short).column("row").to_pylist())
    first = 0
    for part in batch_slices(batch, column):
        kept = [row in chosen for row in range(first, first + part.num_rows)]
        first += part.num_rows
        if all(kept):
            yield part
        elif any(kept):
            yield part.filter(pa.array(kept))


def extract_batches(batches, passthrough: tuple, earliest_only: bool = False):
    """``mapInArrow`` body: keep ``passthrough`` columns, replace ``html`` by raw fields.

    A few MB of html are parsed at a time, identical bodies among them once. With ``earliest_only``,
    only the earliest fetch per page key in each batch is kept (see
    :func:`earliest_rows`).
    """
    for batch in batches:
        for part in html_slices(batch, earliest_only):
            yield _extracted(part, passthrough)


def _extracted(batch: pa.RecordBatch, passthrough: tuple) -> pa.RecordBatch:
    kinds = batch.column("kind").to_pylist()
    htmls = batch.column("html").to_pylist()
    columns = {name: [] for name in STRING_FIELDS + LIST_FIELDS}
    parsed: dict = {}
    for kind, html in zip(kinds, htmls):
        memo_key = (kind, html)
        fields = parsed.get(memo_key)
        if fields is None:
            fields = parsed[memo_key] = page_fields(kind, html)
        for name in STRING_FIELDS:
            columns[name].append(fields.get(name))
        for name in LIST_FIELDS:
            columns[name].append(fields.get(name, []) if kind in FIELD_EXTRACTORS else [])
    arrays = [batch.column(name) for name in passthrough]
    names = list(passthrough)
    for field in FIELDS_ARROW_SCHEMA:
        arrays.append(pa.array(columns[field.name], type=field.type))
        names.append(field.name)
    return pa.RecordBatch.from_arrays(arrays, names=names)
