"""Main text of web pages by two passes of rules over text blocks.

The first pass decides blocks by their length, the share of function words and the share of
linked text. Elements and their names are hints: some stand for page furniture by themselves,
others only where the text in them does not read like prose. Blocks that this leaves open,
most of them short, then take the label of the nearest decided block.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.arrow import add_columns
from shoplens.llm.stopwords import STOP_WORDS

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is no text of the page; it runs to their own end tag.
UNSEEN = frozenset("script style template noscript iframe object svg math textarea select option button title canvas".split())
# Of these, the ones whose content is no markup; without an end tag they take the rest of the page.
RAW = frozenset("script style textarea title iframe".split())
OPTION_END = re.compile(r"</option\b[^>]*>|(?=<(?:option|optgroup|/select|/datalist|/optgroup)\b)", re.IGNORECASE)
# A slash that ends an unquoted value belongs to the value.
UNQUOTED_END = re.compile(r"""=\s*[^\s"'=]+/$""")
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Of these, the ones that hold others and so mark a region of the page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = BLOCKS - frozenset("p hr h1 h2 h3 h4 h5 h6 li dd dt td th tr pre".split())
FURNITURE = frozenset("aside dialog footer head header menu nav".split())
# Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promotion related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the ones that also head sections of an article; alone they are no proof.
TOPIC_NAMES = frozenset("alert disclaimer discussion notice notices promotion related reply social".split())
# Words that say nothing about the content. With any other word a name may be about the article's subject.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box buttons col column container form global group inner item items left links list "
    "main outer page panel posts primary right row secondary section site slot thread top unit wrap wrapper".split()
)
FUNCTION_WORDS = frozenset(word for words in STOP_WORDS.values() for word in words)

LONG_WORDS = 12
LEAST_FUNCTION_SHARE = 0.1
MOST_LINK_SHARE = 0.5


@dataclass
class Block:
    """One block of text, the letters of it that are linked, and where it lies."""

    text: str
    linked: int
    heading: bool
    article: bool
    furniture: bool
    # Forms and elements with a sure furniture name around the block, up to its article.
    marks: int
    # The number of the outermost element around it whose name may mean furniture; 0 for none.
    doubt: int


def name_hint(attributes: str) -> tuple[bool, bool]:
    """Whether an element's names surely mean page furniture, and whether they may."""
    sure = maybe = False
    for name in " ".join(NAMES.findall(attributes)).replace('"', " ").replace("'", " ").split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        furniture = words & FURNITURE_NAMES
        maybe = maybe or bool(furniture)
        sure = sure or bool(furniture - TOPIC_NAMES) and words <= FURNITURE_NAMES | LAYOUT_NAMES
    return sure, maybe


def unseen_ends(html: str, tag: str) -> dict[int, int]:
    """Where each closed element ``tag`` ends, by the end of its start tag; nested ones are paired."""
    raw = "|".join(RAW)
    parts = re.compile(
        rf"<!--.*?(?:-->|\Z)|<(?P<raw>{raw})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])|\Z)"
        rf"|<(?P<end>/?){tag}(?=[\s/>])(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
        re.DOTALL | re.IGNORECASE,
    )
    ends: dict[int, int] = {}
    opened: list[int] = []
    for found in parts.finditer(html):
        if found["end"]:
            if opened:
                ends[opened.pop()] = found.end()
        elif found["end"] is not None and not is_empty(tag, found["attributes"]):
            opened.append(found.end())
    return ends


def is_empty(tag: str, attributes: str) -> bool:
    """Whether a start tag closes itself, which only drawings and formulas can."""
    return tag in ("svg", "math") and attributes.endswith("/") and not UNQUOTED_END.search(attributes)


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; markup, scripts and styles are left out."""
    blocks: list[Block] = []
    outside = ("", False, False, 0, 0)
    regions: list[tuple[str, bool, bool, int, int]] = []
    ends: dict[str, dict[int, int]] = {}
    pieces: list[str] = []
    linked, in_link, heading, doubts, at = 0, False, False, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, linked, heading, *(regions[-1] if regions else outside)[1:]))
        pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        pieces.append(text)
        if in_link:
            linked += len(text.strip())

    while found := MARKUP.search(html, at):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            in_link = in_link and tag != "a"
        elif tag in UNSEEN:
            if tag in RAW:
                close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
            elif tag == "option":
                close = OPTION_END.search(html, at)
                at = close.end() if close else at
            elif not is_empty(tag, found["attributes"]):
                if tag not in ends:
                    ends[tag] = unseen_ends(html, tag)
                # Of an element that is never closed, only the tag is left out.
                at = ends[tag].get(at, at)
            pieces.append(" ")
        elif tag == "a":
            in_link = True
        elif tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        heading = not found["end"] and tag in HEADINGS
        if tag not in REGIONS:
            continue
        if found["end"]:
            depth = next((k for k in range(len(regions) - 1, -1, -1) if regions[k][0] == tag), None)
            if depth is not None:
                del regions[depth:]
        else:
            _, article, furniture, marks, doubt = regions[-1] if regions else outside
            # What wraps an article does not decide for it; an article inside another is a comment on it.
            if tag == "main" or tag == "article" and not (marks and any(region[0] == "article" for region in regions)):
                marks = doubt = 0
            # The heading part of an article belongs to it.
            own = tag in FURNITURE and not (tag == "header" and article)
            marked = tag == "form"
            attributes = found["attributes"]
            if attributes and tag not in ("html", "body") and not own:
                sure, maybe = name_hint(attributes) if tag != "main" else (False, False)
                marked = marked or sure
                own = bool(HIDDEN.search(attributes))
                if maybe and not sure and not doubt:
                    doubts += 1
                    doubt = doubts
            regions.append((tag, article or tag in ("article", "main"), furniture or own, marks + marked, doubt))
    if at < len(html):
        add(html[at:])
    flush()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, divided by an empty line."""
    blocks = text_blocks(html or "")
    sizes, known = [], []
    for block in blocks:
        words = block.text.lower().split()
        sizes.append(len(words))
        known.append(sum(word.strip(".,;:!?") in FUNCTION_WORDS for word in words))
    linked = [block.linked / len(block.text) > MOST_LINK_SHARE for block in blocks]
    prose = [size >= LONG_WORDS and not link for size, link in zip(sizes, linked)]
    # Function words tell nothing on a page in a language that has no list of them.
    body = [k for k, block in enumerate(blocks) if prose[k] and not block.furniture]
    foreign = sum(known[k] for k in body) < LEAST_FUNCTION_SHARE * sum(sizes[k] for k in body)
    good = [long and (foreign or n >= LEAST_FUNCTION_SHARE * size) for long, n, size in zip(prose, known, sizes)]
    # If all of the content lies in marked elements, the outer ones wrap the page.
    wrappers = min((b.marks for b, fits in zip(blocks, good) if not b.furniture and (b.article or fits)), default=0)
    outside = [block.furniture or block.marks > wrappers for block in blocks]
    # An element of doubtful name is part of the text if most of its words are in good blocks.
    balance: dict[int, int] = {}
    for block, fits, size in zip(blocks, good, sizes):
        balance[block.doubt] = balance.get(block.doubt, 0) + (size if fits else -size)
    outside = [out or block.doubt > 0 and balance[block.doubt] < 0 for block, out in zip(blocks, outside)]
    # Elements for articles hold the text, unless there is more good text around them.
    inside = [size if block.article else -size for block, fits, size, out in zip(blocks, good, sizes, outside) if fits and not out]
    if sum(inside) >= 0 and any(block.article and not out for block, out in zip(blocks, outside)):
        outside = [out or not block.article for block, out in zip(blocks, outside)]
    labels: list[bool | None] = []
    for k, block in enumerate(blocks):
        if outside[k] or linked[k] and not block.heading:
            labels.append(False)
        elif good[k]:
            labels.append(True)
        elif sizes[k] >= LONG_WORDS and not block.article:
            labels.append(False)
        else:
            # Short blocks, and an article's unusual passages, such as tables and code.
            labels.append(None)
    return "\n\n".join(block.text for block, keep in zip(blocks, inherit(labels, outside)) if keep)


def inherit(labels: list[bool | None], outside: list[bool]) -> list[bool]:
    """Open labels filled from the nearest decided block that is not ``outside`` the content.

    Of two equally near ones, one that is kept decides; where none is decided, blocks stay.
    """
    size = len(labels)
    distance, value = [size + 1] * size, [True] * size
    for order in (range(size), range(size - 1, -1, -1)):
        last = None
        for k in order:
            if labels[k] is not None and not outside[k]:
                last = k
            if last is not None and (abs(k - last), not labels[last]) < (distance[k], not value[k]):
                distance[k], value[k] = abs(k - last), bool(labels[last])
    return [value[k] if label is None else label for k, label in enumerate(labels)]


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """``df`` with ``text``, the main text of each whole page, instead of the ``html`` column.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are divided by an empty line. Null and empty pages and pages without text have an
    empty text; cut-off markup at the end of a page is dropped. Rows are independent, and
    other columns pass through; one called ``text`` is replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page) for page in column.to_pylist()], pa.string())]

    return add_columns(df, html, T.StructType([T.StructField("text", T.StringType())]), compute).drop(html)
