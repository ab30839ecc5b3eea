"""Main text of web pages by wrappers learnt from all pages of a host.

A page is read as a stream of tokens: containers that open and close, and the
text blocks in them.  Repeated runs of tokens are folded into groups.  The
streams of a host are then aligned one after another into a union-free
regular expression, the wrapper (Crescenzi, Mecca and Merialdo, "RoadRunner",
VLDB 2001): where two differ, a run that only one has becomes optional, a run
that one repeats becomes a repeated group, and a text that differs becomes a
slot.  The wrapper tells the host's content from its frame: the texts of the
article element on pages that have one, else all slots outside of menus,
forms and the like.

Pages are aligned where they are read; only wrappers, one for each partition
and host, are shuffled and aligned with each other.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.urls import host_of
from spreadlens.sources.workspace import materialize

HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|iframe|svg|select|button)\b[^>]*>"
                    r".*?(?:</\1\s*>|\Z)")
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>|<[!?/][^>]*>")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
#: Elements inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section "
                       "table ul".split())
MAIN = re.compile(r"<(article|main)\b")
#: Containers that hold no content, by element and by words in their class, id or role.
FRAME = re.compile(r"<(?:nav|footer|aside|form|menu|dialog|fieldset)\b|[.](?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|"
                   r"cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|"
                   r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=[.<#]|\Z)")
#: Elements whose classes describe the page or its article, such as "has-sidebar", and not a part to leave out.
WHOLE = re.compile(r"<(body|main|article)\b[^<#]*")
#: Words that mark an article as a reader's comment.
READERS = re.compile(r"[.](?:comments?|replies|reply|respond|disqus)(?=[.<#]|\Z)")
PAGE_HEADER = re.compile(r"\A(?:(?!<article|<main).)*<header\b")
#: Longest run of tokens that is recognised as repeated.
MAX_RUN = 8
#: Stands for more than one page.
SEVERAL = 0


class Node(NamedTuple):
    """A token or, with a ``body``, a repeated group.  ``text`` is a hash of a
    text that has been the same on all pages so far, and None for a slot.
    ``page`` is a hash of the only page that has shown the text, or SEVERAL."""
    key: str
    text: int | None = None
    body: tuple[Node, ...] = ()
    optional: bool = False
    page: int = SEVERAL


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """Text blocks in page order, each with the path of containers around it.
    Containers that close give an empty text."""
    page = HIDDEN.sub("", page or "")
    path, parts, at, element = [], [], 0, ""

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield f"{''.join(path)}#{element}", text

    for tag in TAG.finditer(page):
        parts.append(page[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            yield from block()
            element = "" if tag[1] or name in CONTAINERS else name
            if name in CONTAINERS and not tag[1]:
                words = " ".join("".join(m) for m in NAMES.findall(tag[3])).lower()
                path.append(f"<{name}" + "".join(f".{w}" for w in re.findall(r"[a-z]+", words)))
            elif name in CONTAINERS:
                while any(re.match(rf"<{name}\b", p) for p in path):
                    closed = path.pop()
                    yield "".join(path) + closed, ""
                    if re.match(rf"<{name}\b", closed):
                        break
    parts.append(page[at:])
    yield from block()


@lru_cache(maxsize=65536)
def in_frame(path: str) -> bool:
    """Whether the path leads into a part without content."""
    path = WHOLE.sub(lambda element: element[0] if READERS.search(element[0]) and element[1] == "article" else f"<{element[1]}", path)
    return bool(FRAME.search(path) or PAGE_HEADER.search(path))


def folded(page: str | None) -> tuple[Node, ...]:
    """The page's tokens with repeated runs folded into groups."""
    nodes: list[Node] = []
    tokens = [(key, crc32(text.encode()) if text else None) for key, text in blocks(page)]
    # Copies of a page may differ in their frame.
    shown = crc32(repr([token for token in tokens if token[1] is not None and not in_frame(token[0])]).encode()) or 1
    for key, text in tokens:
        nodes.append(Node(key, text, page=SEVERAL if text is None else shown))
        while fold_last(nodes):
            pass
    return tuple(nodes)


def fold_last(nodes: list[Node]) -> bool:
    for n in range(1, min(MAX_RUN, len(nodes) - 1) + 1):
        run, before = nodes[-n:], nodes[-n - 1]
        if keys(before.body) == keys(run):
            nodes[-n - 1:] = [before._replace(body=merged(before.body, run))]
            return True
        if keys(nodes[-2 * n:-n]) == keys(run):
            nodes[-2 * n:] = [group(merged(nodes[-2 * n:-n], run))]
            return True
    return False


def keys(nodes) -> list[str]:
    return [n.key for n in nodes]


def group(body: tuple[Node, ...]) -> Node:
    return Node(f"({' '.join(keys(body))})+", body=body)


def merged(one, other) -> tuple[Node, ...]:
    """Two runs with the same keys as one; texts that differ become slots."""
    return tuple(a if a == b else Node(a.key, a.text if a.text == b.text else None, merged(a.body, b.body), a.optional or b.optional,
                                       a.page if a.page == b.page else SEVERAL)
                 for a, b in zip(one, other))


def align(one: tuple[Node, ...], other: tuple[Node, ...]) -> tuple[Node, ...]:
    """The wrapper that fits whatever either of two wrappers fits."""
    if one == other:
        return one
    if keys(one) == keys(other):
        return merged(one, other)
    result: list[Node] = []
    for kind, a, b, c, d in SequenceMatcher(None, keys(one), keys(other), autojunk=False).get_opcodes():
        left, right = one[a:b], other[c:d]
        if kind == "equal":
            result += merged(left, right)
        elif len(left) == 1 and keys(left[0].body) == keys(right):
            result.append(left[0]._replace(body=merged(left[0].body, right)))
        elif len(right) == 1 and keys(right[0].body) == keys(left):
            result.append(right[0]._replace(body=merged(right[0].body, left)))
        else:
            result += [n._replace(optional=True) for n in left + right]
    return tuple(result)


def texts_of(nodes: tuple[Node, ...]) -> Iterator[Node]:
    for node in nodes:
        if node.body:
            yield from texts_of(node.body)
        elif "#" in node.key:
            yield node


def content_of(wrapper: tuple[Node, ...]) -> list[str]:
    """Paths of the texts that are content: those in an article or main element,
    and the slots, for pages without such texts.  A text that only one page and
    its copies show counts as a slot; it is frame if different pages share it."""
    content = [n for n in texts_of(wrapper) if not in_frame(n.key)]
    pages: dict[tuple[str, int | None], set[int]] = {}
    for n in content:
        pages.setdefault((n.key, n.text), set()).add(n.page)
    shared = {text for text, seen in pages.items() if len(seen) > 1 or SEVERAL in seen}
    return sorted({n.key for n in content if MAIN.search(n.key) or n.text is None or (n.key, n.text) not in shared})


def packed(wrapper: tuple[Node, ...]) -> str:
    return json.dumps(wrapper)


def unpacked(value: str | list) -> tuple[Node, ...]:
    nodes = json.loads(value) if isinstance(value, str) else value
    return tuple(Node(key, text, unpacked(body), optional, page) for key, text, body, optional, page in nodes)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, content`` from a table of ``host, html``: for each host, the
    paths of the texts that its wrapper marks as content."""
    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[Node, ...]] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                nodes = folded(page)
                found[host] = align(found.get(host, nodes), nodes)
        yield pd.DataFrame([(h, packed(w)) for h, w in found.items()], columns=["host", "wrapper"])

    @F.pandas_udf("array<string>")
    def combine(wrappers: pd.Series) -> pd.Series:
        results = []
        for parts in wrappers:
            wrapper = unpacked(parts[0])
            for part in parts[1:]:
                wrapper = align(wrapper, unpacked(part))
            results.append(content_of(wrapper))
        return pd.Series(results, dtype=object)

    return (pages.mapInPandas(infer, "host string, wrapper string").groupBy("host")
            .agg(F.sort_array(F.collect_set("wrapper")).alias("wrappers"))
            .select("host", combine("wrappers").alias("content")))


@lru_cache(maxsize=4096)
def _paths(content: tuple[str, ...]) -> tuple[frozenset[str], frozenset[str]]:
    """The paths inside article or main elements, and the others."""
    main = frozenset(p for p in content if MAIN.search(p))
    return main, frozenset(content) - main


def content_texts(page: str | None, content: tuple[str, ...]) -> list[str]:
    """The page's texts in its article or main element, else those in slots."""
    main, slots = _paths(content)
    found = [(key, text) for key, text in blocks(page) if text]
    return [text for key, text in found if key in main] or [text for key, text in found if key in slots]


def main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``<id_col>, url, text`` for every page.

    Blocks are joined by single spaces in page order, with character
    references decoded and white space inside a block turned into one space.
    Null and empty pages have an empty text; pages without a host are treated
    as one host.
    """
    @F.pandas_udf("string")
    def extract(html_text: pd.Series, content: pd.Series) -> pd.Series:
        return pd.Series([" ".join(content_texts(page, tuple(paths))) for page, paths in zip(html_text, content)], dtype=object)

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    wrappers = materialize(learn_wrappers(rows.select("host", "html")), "wrappers")
    return rows.join(wrappers, "host").select(F.col("id").alias(id_col), "url", extract("html", "content").alias("text"))
