"""Main text of web pages by rules on blocks and their neighbours."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = set("script style noscript template title svg annotation annotation-xml iframe object canvas audio video select option textarea button".split())
#: Elements that frame a page or ask for input.
FRAMES = set("nav footer aside form menu dialog header".split())
#: Words that mark the same in a class, id or role made up of them and the neutral ones.
FRAME_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer footer gdpr header login menu modal nav navbar navigation newsletter notice overlay
    pagination popup promo promotion reactions related replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
NEUTRAL_WORDS = set("area bar block bottom box container global inner left links list main right section site top wrap wrapper".split())
#: Share of a page's text from which such a mark is taken for one of layout, and the same
#: where it holds all that the page marks as article.
MOST, MOST_WITH_ARTICLE = 0.75, 0.5
ARTICLE = {"article", "main"}
#: Elements that end one block and start another.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Hidden elements that run to the end of the page if nothing ends them, and those that another of their kind ends.
RAW, SINGLE = {"script", "style"}, {"option", "select", "button"}
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind or the block around them begins or ends.
OPEN_ENDED = set("p li dt dd tr td th option".split())
#: Frequent small words of some languages. Text in other scripts has none, and none is asked of it.
STOP_WORDS = set("""a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this
    to was we were which with you
    als am auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nicht sich sie sind und von war wie wir zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les mais ne nous ou par pas pour qui que sa se ses son sur un une
    al como con del el ella ellos era este ha la las lo los más no para pero por se su sus un una y""".split())
#: Longest text that may take the label of its neighbours, and the same beside a marked article;
#: share of stop words in prose and of linked characters in lists of links.
SHORT, MEDIUM, PROSE, LINKED = 70, 200, 0.2, 0.35

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^<]+|<", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I | re.S)
BLOCK_TAG = re.compile(rf"(?=</?(?:{'|'.join(sorted(BLOCKS))})(?![^\s/>]))", re.I)
WORD = re.compile(r"[^\W\d_]+")
#: Letters beyond the Latin ones.
OTHER_SCRIPT = re.compile(r"[^\W\d_\u0000-\u024F]")


@dataclass
class Block:
    in_article: bool = False
    framed: bool = False
    heading: bool = False
    wrappers: frozenset[int] = frozenset()
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def blocks(page: str) -> list[Block]:
    """The pieces of visible text in page order, cut at the borders of block elements."""
    found, open_tags, at = [Block()], [], 0
    while at < len(page) and (token := TOKEN.match(page, at)):
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                found[-1].parts.append(token[0])
                found[-1].linked += len(token[0].strip()) if any(t[0] == "a" for t in open_tags) else 0
            continue
        if name in HIDDEN and not token[1]:
            if not token[3].endswith("/"):
                at = _hidden_end(page, at, name)
            continue
        if name == "br":
            found[-1].parts.append(" ")
        if token[1]:
            if name in (t[0] for t in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            if name in BLOCKS:  # what is left open inside a paragraph or link ends with it
                while open_tags and (open_tags[-1][0] == name and name in OPEN_ENDED or open_tags[-1][0] == "p" or open_tags[-1][0] not in BLOCKS):
                    open_tags.pop()
            outer = open_tags[-1] if open_tags else ("", False, frozenset())
            frame = name in FRAMES and not (name == "header" and outer[1])
            frame = frame or name not in ("html", "body", "article", "main") and _names_frame(token[3])
            open_tags.append((name, outer[1] or name in ARTICLE, outer[2] | {at} if frame else outer[2]))
        if name in BLOCKS:
            _, inside, wrappers = open_tags[-1] if open_tags else ("", False, frozenset())
            found.append(Block(inside, False, bool(re.fullmatch("h[1-6]", name)) and not token[1], wrappers))
    found = [b for b in found if b.text()]
    layout = _layout(found)
    for b in found:
        b.framed = bool(b.wrappers - layout)
    return found


def _names_frame(attributes: str) -> bool:
    """Whether a whole class, id or role names a page frame, as ``cookie-notice`` does and
    ``has-sidebar`` does not."""
    names = " ".join((m[1] or m[2] or m[3] or "").lower() for m in NAMES.finditer(attributes)).split()
    parts = [set(re.split(r"[^a-z]+", x)) - {""} for x in names]
    return any(x & FRAME_WORDS and x <= FRAME_WORDS | NEUTRAL_WORDS for x in parts)


def _layout(rows: list[Block]) -> set[int]:
    """The frames, by element or by name, that hold most of the page's text: a form around the
    whole page, say."""
    sizes: dict[int, int] = {}
    total = 0
    for b in rows:
        size = max(0, len(b.text()) - b.linked)
        total += size
        for w in b.wrappers:
            sizes[w] = sizes.get(w, 0) + size
    articles = [b.wrappers for b in rows if b.in_article]
    around = frozenset.intersection(*articles) if articles else frozenset()
    return {w for w, size in sizes.items() if size > (MOST_WITH_ARTICLE if w in around else MOST) * total}


def _hidden_end(page: str, at: int, name: str) -> int:
    """Where a hidden element ends that has its content from ``at``; without an end tag, at
    the next block element."""
    ends = rf"</{re.escape(name)}(?![^\s/>])[^>]*>"
    if name in SINGLE:
        ends += rf"|(?=<{name}\b)"
    if name == "option":
        ends += r"|(?=</?(?:optgroup|select|datalist)\b)"
    end = re.compile(ends, re.I).search(page, at)
    if not end and name not in RAW:
        end = BLOCK_TAG.search(page, at)
    return end.end() if end else len(page)


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block.

    Long blocks with enough stop words are text, and those with many links are not. Other long
    blocks, such as listings, are text if a decided neighbour is or if the page has no block with
    enough stop words; short blocks take the label of the nearest decided block (of two as
    near, the one before), headings that of the next one. Without any decided block all stay.
    Unless there is more prose outside, what a page marks as article is text but for lists of
    links, and what stands beside it needs a longer block of prose, itself or nearby.
    """
    rows = [b for b in blocks(page or "") if not b.framed]
    labels = [_label(b) for b in rows]
    if True not in labels:
        labels = [True if label is None and len(b.text()) > SHORT else label for b, label in zip(rows, labels, strict=True)]
    prose = {True: 0, False: 0}
    for b, label in zip(rows, labels, strict=True):
        if label and (b.in_article or len(b.text()) > MEDIUM):
            prose[b.in_article] += len(b.text())
    if any(b.in_article for b in rows) and prose[True] >= prose[False]:
        beside = [i for i, b in enumerate(rows) if not b.in_article]
        others = _spread([rows[i] for i in beside], [labels[i] if not labels[i] or len(rows[i].text()) > MEDIUM else None for i in beside], False)
        final = [b.linked < 0.9 * len(b.text()) or len(b.text()) > SHORT for b in rows]
        for i, good in zip(beside, others, strict=True):
            final[i] = good
    else:
        final = _spread(rows, labels, True)
    return "\n".join(b.text() for b, good in zip(rows, final, strict=True) if good)


def with_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the string ``text`` in place of ``page``: the main text of the whole
    page, empty for null or empty pages and those without any. A column ``text`` that is there
    already is replaced."""
    extract = F.pandas_udf(lambda values: pd.Series([main_text(v) for v in values], dtype="object"), "string")
    return pages.withColumn("text", extract(F.col(page))).drop(*{page} - {"text"})


def _label(block: Block) -> bool | None:
    text = block.text()
    if block.linked > LINKED * len(text):
        return False
    if len(text) <= SHORT:
        return None
    found = WORD.findall(text.lower())
    if len(OTHER_SCRIPT.findall(text)) > sum(map(len, found)) / 2:
        return True
    return True if sum(w in STOP_WORDS for w in found) >= PROSE * max(1, len(found)) else None


def _spread(rows: list[Block], labels: list[bool | None], otherwise: bool) -> list[bool]:
    """The labels, with those of neighbours where there is none; ``otherwise`` without any."""
    before, after = _nearest(labels, otherwise), _nearest(labels[::-1], otherwise)[::-1]
    return [label if label is not None else x[0][1] or x[1][1] if len(b.text()) > SHORT else _inherited(*x, b.heading)
            for label, b, *x in zip(labels, rows, before, after, strict=True)]


def _nearest(labels: list[bool | None], otherwise: bool) -> list[tuple[float, bool]]:
    """For each block the distance and label of the last decided one up to it."""
    found, last = [], (float("inf"), otherwise)
    for label in labels:
        last = (last[0] + 1, last[1]) if label is None else (0, label)
        found.append(last)
    return found


def _inherited(before: tuple[float, bool], after: tuple[float, bool], heading: bool) -> bool:
    if after[0] < before[0] or heading and after[0] < float("inf"):
        return after[1]
    return before[1]
