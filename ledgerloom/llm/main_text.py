"""Main text of web pages: the article without menus, adverts, forms, comments and the like.

A page is cut into blocks, the texts between two tags that begin or end a paragraph, heading, cell
and so on.  A recurrent network reads all of them and labels each (see ``block_labeller``); the main
text is what it keeps, in page order.  Pages are read by themselves, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.block_labeller import Block, Labeller, path_bit, trained_labeller
from ledgerloom.llm.frames import packed, text_or_empty, unpacked
from ledgerloom.sources.tables import read_table

#: Elements that start a block.  All others are part of the text around them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())

#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset("script style title textarea iframe noscript template svg math select button canvas audio video object".split())

#: Of these, the ones that last to the end of the page if they are not closed.
RAW_TAGS = frozenset("script style title textarea iframe noscript".split())

#: Elements that end the one before them if it is of the same group.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


@lru_cache(maxsize=50_000)
def _own_path(tag: str, attributes: str) -> int:
    """The bits of an element's tag and of the words in its class, id and role."""
    path = path_bit(f"<{tag}>")
    for found in _NAMES.findall(attributes):
        for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(found)).lower()):
            path |= path_bit(word)
    return path


def page_blocks(html: str) -> list[Block]:
    """The texts of a page, in order.  Takes time in proportion to its length, whatever it holds."""
    blocks: list[Block] = []
    stack, opened = [("", 0)], Counter()  # open elements with the bits of all around them
    parts: list[str] = []
    links = linked = at = 0
    unclosed: set[str] = set()

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            parts.append(piece)
            linked += len(piece) if links else 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            whole = " ".join("".join(parts).split())
            if whole:
                tag, path = stack[-1]
                blocks.append(Block(whole, path | path_bit(f"in <{tag}>"), min(linked / len(whole), 1.0)))
            parts.clear()
            linked = 0

    def close(tag: str) -> None:
        while opened[tag]:
            name, _ = stack.pop()
            opened[name] -= 1
            if name == tag:
                return

    while True:
        start = html.find("<", at)
        if start < 0:
            text(html[at:])
            break
        text(html[at:start])
        after = html[start + 1:start + 3]
        if after[:1] in ("!", "?") or (after[:1] == "/" and not after[1:].isalpha()):
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + 2)
            if end < 0:
                break
            at = end + (3 if comment else 1)
            continue
        if not (after[:1].isascii() and after[:1].isalpha() or after[:1] == "/" and after[1:].isascii()):
            text("<")
            at = start + 1
            continue
        found = _TAG.match(html, start)
        if not found:  # the page ends inside a tag
            break
        at, closing, tag = found.end(), found[1], found[2].lower()
        if tag in HIDDEN_TAGS and not closing and not found[3].endswith("/"):
            end = None if tag in unclosed else re.compile(f"</{tag}\\b[^>]*>?", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in RAW_TAGS:
                break
            else:
                unclosed.add(tag)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            text(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            if closing:
                close(tag)
                continue
            if stack[-1][0] == "p":
                close("p")
            if stack[-1][0] in SIBLINGS.get(tag, "").split():
                close(stack[-1][0])
            if tag == "tr" and stack[-1][0] == "tr":
                close("tr")
            if tag != "hr":
                stack.append((tag, stack[-1][1] | _own_path(tag, found[3] if len(found[3]) < 2000 else "")))
                opened[tag] += 1
    end_block()
    return blocks


def extract_main_text(pages: DataFrame, html_col: str = "html", labeller: Labeller | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """``pages`` with the main ``text`` of each, its blocks on lines of their own, and ``n_chars``.  ``keep``
    names the input columns to return, by default all.

    Character references are decoded, and white space inside a block becomes one space.  ``labeller`` is by
    default one that has learned from made-up pages (see ``page_layouts``).

    - A NULL or empty page, or one without main text, has an empty text.
    - Rows are read one by one, also if they repeat.  An empty table gives an empty result.
    - Bytes that are not UTF-8 come out as replacement characters.
    - Input columns keep their names and values; one that is called like an added column gives way."""
    labeller = labeller or trained_labeller()
    rows = packed(pages, keep, html=text_or_empty(html_col).cast("binary"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [""] * len(batch)
            for some in _groups(batch.column(1)):
                for (k, blocks), main in zip(some, labeller.main_text([b for _, b in some])):
                    texts[k] = "\n".join(b.text for b, keep in zip(blocks, main) if keep)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    out = rows.mapInArrow(extract, StructType([rows.schema["row"]]).add("text", "string"))
    return unpacked(out.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars")


def _groups(pages: pa.Array, cells: int = 20_000) -> Iterator[list[tuple[int, list[Block]]]]:
    """The blocks of pages of similar length, so many at a time that they fill few cells."""
    order = sorted(range(len(pages)), key=lambda k: len(pages[k].as_buffer()))
    some: list[tuple[int, list[Block]]] = []
    longest = 0
    for k in order:
        blocks = page_blocks(str(pages[k].as_buffer(), "utf-8", "replace"))
        longest = max(longest, len(blocks))
        if some and longest * (len(some) + 1) > cells:
            yield some
            some, longest = [], len(blocks)
        some.append((k, blocks))
    if some:
        yield some


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"), keep=["page_id", "url"])
