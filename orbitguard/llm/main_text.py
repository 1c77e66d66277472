"""Main text of web pages by tag-path ratios.

Every text node belongs to the path of tags above it. Per path, text length,
punctuation and link text are added up, smoothed over neighbouring paths and
fused into one value. The element that holds the most value is the core of the
page; the content reaches from there up to where more links than sentences
would be added, and all of its blocks are kept, except menus, forms, comments
and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKED = 2.0  # weight of text in an article or main element
DOUBT = 0.1   # weight of text for each element around it that looks like furniture and yet may hold the content
LEAST = 0.3   # of the core's value, for further articles that are content as a whole

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "template", "textarea", "title", "iframe")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_REGION = frozenset("article body div main section table td".split())
_NEVER = frozenset("aside button canvas dialog footer menu nav object select svg".split())
_SELDOM = frozenset("form head header".split())     # furniture, unless the page lies in it
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id and role attributes that mark page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|copyright|disqus|footer|gdpr|header|login|masthead|menus?|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MARKS = re.compile(r"[.,;:!?。，、]")


class Element(NamedTuple):
    tag: str
    above: int          # place of the element around it; the page itself is at 0
    path: int           # number of its path of tags
    furniture: bool
    link: bool          # in a link
    heading: bool       # in a heading


def read_page(page: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The elements in their order, and (element, block, text) of each text node; nodes of one block share a number. Raw text is left out."""
    elements, nodes = [Element("", 0, 0, False, False, False)], []
    paths: dict[tuple[int, str], int] = {}
    stack = [0]
    block = at = 0
    while at <= len(page):
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text:
            nodes.append((stack[-1], block, unescape(text)))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in _BLOCK:
            block += 1
        if token[1]:
            for k in range(len(stack) - 1, 0, -1):
                if elements[stack[k]].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            nodes.append((stack[-1], block, " "))
        if tag in _VOID or token[3].endswith("/") and tag not in _BLOCK:
            continue
        if tag in _BLOCK and tag not in _CLOSES:
            while any(elements[s].tag == "p" for s in stack) and tag != "html":    # a block ends an open paragraph and what is open in it
                del stack[max(k for k, s in enumerate(stack) if elements[s].tag == "p"):]
        elif elements[stack[-1]].tag in _CLOSES.get(tag, ()):
            stack.pop()
        names = " ".join(filter(None, (x for m in _NAMES.findall(token[3]) for x in m)))
        around = elements[stack[-1]]
        path = paths.setdefault((around.path, f"{tag}.{names}" if tag in _REGION and names else tag), len(paths) + 1)
        furniture = tag in _NEVER or tag in _SELDOM or bool(names and tag not in ("html", "body", "article", "main") and _FURNITURE.search(names))
        elements.append(Element(tag, stack[-1], path, furniture, around.link or tag == "a", around.heading or tag in _HEADING))
        stack.append(len(elements) - 1)
    return elements, nodes


def sums_below(elements: list[Element], own: list[float]) -> list[float]:
    """Each element's own number and those of all elements in it."""
    sums = list(own)
    for k in range(len(elements) - 1, 0, -1):
        sums[elements[k].above] += sums[k]
    return sums


def trust(elements: list[Element], nodes: list[tuple[int, int, str]]) -> list[float]:
    """Weight of each element's text: 0 in furniture.

    Names mislead where an element around the whole page is called after a part
    of it. So an element that holds an article or main element, or most of the
    page's text, only weighs less.
    """
    size, marked = [0.0] * len(elements), [0.0] * len(elements)
    for k, _, text in nodes:
        size[k] += 0 if elements[k].link else len(text.strip())
    size = sums_below(elements, size)
    for k, e in enumerate(elements):
        marked[k] = float(e.tag in ("article", "main") and size[k] > 0)
    marked = sums_below(elements, marked)
    weights = [1.0]
    for k, e in enumerate(elements[1:], 1):
        wraps = e.tag not in _NEVER and (marked[k] > 0 or 2 * size[k] > size[0])
        weights.append(weights[e.above] * (1 if not e.furniture else DOUBT if wraps else 0))
    return weights


def path_values(elements: list[Element], nodes: list[tuple[int, int, str]]) -> list[float]:
    """Each node's share of its path's fused value."""
    paths: dict[int, list[float]] = {}
    for k, _, text in nodes:
        sums = paths.setdefault(elements[k].path, [0.0, 0.0, 0.0])
        sums[0] += len(text.strip())
        sums[1] += len(_MARKS.findall(text))
        sums[2] += len(text.strip()) if elements[k].link else 0
    fused = [(s[0] - s[2]) * (1 + s[1]) ** 0.5 for s in paths.values()]
    smooth = [fused[k] + 0.25 * (sum(fused[max(0, k - 1):k]) + sum(fused[k + 1:k + 2])) for k in range(len(fused))]
    ratio = {path: value / max(sums[0], 1) for (path, sums), value in zip(paths.items(), smooth, strict=True)}
    return [ratio[elements[k].path] * len(text.strip()) for k, _, text in nodes]


def main_text(page: str | None) -> str:
    """The page's content blocks, one a line. Empty for a page without text outside its furniture."""
    elements, nodes = read_page(page or "")
    weights = trust(elements, nodes)
    nodes = [n for n in nodes if weights[n[0]]]
    region, article, outer = [0], [0], [0]      # nearest region, nearest article, outermost article or main element
    for k, e in enumerate(elements[1:], 1):
        region.append(k if e.tag in _REGION else region[e.above])
        article.append(k if e.tag == "article" else article[e.above])
        outer.append(outer[e.above] or (k if e.tag in ("article", "main") else 0))
    values, whole = [0.0] * len(elements), [0.0] * len(elements)
    for (k, _, _), value in zip(nodes, path_values(elements, nodes), strict=True):
        value *= weights[k] * (MARKED if outer[k] else 1)
        values[region[k]] += value
        whole[article[k]] += value
    core = max(range(len(elements)), key=values.__getitem__)
    line = [core]
    while line[-1]:
        line.append(elements[line[-1]].above)
    around = set(line)
    hidden = [False]
    for k, e in enumerate(elements[1:], 1):
        hidden.append(hidden[e.above] or e.furniture and k not in around)
    nodes = [n for n in nodes if not hidden[n[0]]]

    # What each element adds to the content: sentences and headings speak for it, links against it.
    gains = [0.0] * len(elements)
    for k, _, text in nodes:
        other = article[k] and article[k] not in around
        if other and article[core] and whole[article[k]] >= LEAST * whole[article[core]]:
            gain = 0.5
        elif other and not article[core] or outer[core] and outer[k] != outer[core] and not other:
            gain = -0.5
        else:
            gain = -2.5 if elements[k].link else 0.5 if elements[k].heading or _MARKS.search(text) else -0.5
        gains[k] += gain * len(text.strip())
    gains = sums_below(elements, gains)
    content = article[core] or core
    for k in line[line.index(content):]:
        if gains[k] > gains[content]:
            content = k
    inside = [content == 0]
    for k, e in enumerate(elements[1:], 1):
        inside.append(k == content or inside[e.above])
    blocks: dict[int, list[str]] = {}
    for k, block, text in nodes:
        if inside[k]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each page (page_id, url, html). A null or empty page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
