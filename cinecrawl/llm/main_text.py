"""Main-text extraction from web pages by block rules in two passes.

A page is cut into blocks at block-level tags. The first pass decides blocks by their
share of link text, their length and their density of stop words; what a page itself
marks as menu, footer, advert and the like is never main text. Blocks that this leaves
open, mostly short ones, take the label of the nearest decided neighbours in the second
pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.functions.batches import batch_slices

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from have in is it not of on or that the this to was which with "
    "au avec ce dans de des du en est et il la le les ne par pas pour que qui se sur un une "
    "als auf das dem den der die ein eine es im ist mit nicht sich und von zu "
    "como con del el lo los no para su una y".split()
)
UNSEEN = frozenset("script style noscript template svg iframe object select textarea title".split())
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Elements that say what their text is; an unclosed one ends with the element around it.
PARTS = frozenset("article aside body dialog div footer form header main nav section table ul ol".split())
SIDE_PARTS = frozenset("aside dialog footer form nav".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
TAG_NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9]*)")

WORD = re.compile(r"[^\W\d_]+")

SHORT, LONG, LINKED, STOP_SHARE = 20, 80, 0.5, 0.15


@dataclass
class Block:
    text: str
    linked: int  # characters of link text
    side: bool  # inside a menu, footer, advert or the like
    article: bool
    part: int  # the innermost element around it that says what its text is


def _tags(page: str):
    """Yield ``(text before, tag)`` along a page, comments and unseen elements left out; never backtracks."""
    at, lowered, missing = 0, None, set()
    while True:
        start = page.find("<", at)
        while start >= 0 and not (page[start + 1 : start + 2].isalpha() or page[start + 1 : start + 2] in ("/", "!", "?")):
            start = page.find("<", start + 1)
        if start < 0:
            yield page[at:], ""
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            yield page[at:start], ""
            if end < 0:
                return
            at = end + 3
            continue
        end = page.find(">", start)
        if end < 0:
            yield page[at:start], ""
            return
        opened = page.find('="', start, end)
        if opened >= 0 and page.count('"', start, end) % 2:  # a > inside a quoted value
            closed = page.find('"', end)
            end = page.find(">", closed) if 0 <= closed and page.find(">", closed) >= 0 else end
        tag = page[start + 1 : end]
        yield page[at:start], tag
        at = end + 1
        name = TAG_NAME.match(tag)
        name = name[1].lower() if name and tag[0] != "/" else ""
        if name in UNSEEN and not tag.endswith("/") and name not in missing:
            lowered = lowered or _lower(page)
            close = lowered.find(f"</{name}", at)
            if close >= 0:
                at = close
            elif name in ("script", "style"):
                return
            else:
                missing.add(name)


def _lower(page: str) -> str:
    """The page with A-Z lowered, every character at its old place."""
    return page.translate(_LOWERED)


_LOWERED = {upper: upper + 32 for upper in range(65, 91)}


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    found: list[Block] = []
    open_parts: list[tuple[str, bool, bool, int]] = []  # name, number; side and article also from all around it
    texts: list[str] = []
    links, linked, parts = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        texts.clear()
        if text:
            _, side, article, part = open_parts[-1] if open_parts else ("", False, False, 0)
            found.append(Block(text, linked, side, article, part))
        linked = 0

    counts: dict[str, int] = {}
    for text, tag in _tags(page):
        if text:
            texts.append(text)
            linked += len(text.strip()) * (links > 0)
        match = TAG_NAME.match(tag)
        if not match:
            continue
        name, closing = match[1].lower(), tag[0] == "/"
        if name == "a":
            links = 0 if closing else 1
        if name not in BLOCKS:
            continue
        close_block()
        if name not in PARTS:
            continue
        if not closing:
            _, side, article, _ = open_parts[-1] if open_parts else ("", False, False, 0)
            named = {w for m in NAMES.finditer(tag) for w in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower())}
            inside = name in ("article", "main") and not named & SIDE_NAMES
            side = side or name in SIDE_PARTS or (name == "header" and not article)
            side = side or (name not in ("article", "main", "body") and bool(named & SIDE_NAMES) and name != "header")
            side = side or (name == "article" and bool(named & SIDE_NAMES))
            parts += 1
            open_parts.append((name, side, article or inside, parts))
            counts[name] = counts.get(name, 0) + 1
        elif counts.get(name):
            links = 0
            while open_parts:
                ended = open_parts.pop()[0]
                counts[ended] -= 1
                if ended == name:
                    break
    close_block()
    return found


def stop_share(text: str) -> float:
    """The share of stop words among a text's words, signs around and between them apart."""
    words = WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) / len(words) if words else 0.0


def first_pass(block: Block) -> bool | None:
    """True for main text, False for anything else, None for a block that does not tell by itself."""
    if block.side or (block.linked > LINKED * len(block.text) and (len(block.text) > SHORT or not block.article)):
        return False
    if len(block.text) >= 3 * LONG or (len(block.text) >= SHORT and stop_share(block.text) >= STOP_SHARE):
        return True
    return None


def _nearest(labels: list[bool | None], keys: list) -> list[set[bool]]:
    """For each place, the labels of the nearest decided places before and after it that have its key."""
    found: list[set[bool]] = [set() for _ in labels]
    for places in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict = {}
        for k in places:
            if keys[k] in last:
                found[k].add(last[keys[k]])
            if labels[k] is not None:
                last[keys[k]] = labels[k]
    return found


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels for all blocks: an open one takes that of its nearest decided neighbours.

    Neighbours within the same element count first, then those on the whole page. Between
    text and something else, a block goes with the text if it has a stop word. Where no
    neighbour is text, only an article's own markup makes a block text, or the lack of
    any other text on the page.
    """
    inside = _nearest(labels, [block.part for block in blocks])
    around = _nearest(labels, [0] * len(blocks))
    bare = True not in labels and not any(block.article and not block.side for block in blocks)
    final = []
    for block, label, near, far in zip(blocks, labels, inside, around):
        if label is None:
            known = near or far
            label = known == {True} or block.article or bare or (True in known and stop_share(block.text) > 0)
        final.append(label)
    return final


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in order, joined by a space; empty for NULL or a page without any."""
    blocks = page_blocks(page or "")
    labels = second_pass(blocks, [first_pass(block) for block in blocks])
    return " ".join(block.text for block, label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. ``text`` is empty where there is none, also for NULL html.
    Other columns are ignored.
    """
    columns = pages.select("page_id", "url", "html")
    schema = T.StructType([*columns.schema.fields[:2], T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, column=2):
                texts = pa.array([main_text(page) for page in part.column(2).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], names=schema.fieldNames())

    return columns.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
