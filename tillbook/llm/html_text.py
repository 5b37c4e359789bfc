"""Main text of web pages by inferred page wrappers.

Pages of one host come from a few templates. Every page is read as a stream of text slots, each named by
its open block elements. Aligning the streams of a host one after the other gives a
wrapper, a regular expression without unions: slots that all pages share, optional slots where a page
has one more or one fewer, and repeated slots such as the paragraphs of an article. A wrapper also tells
which slots hold the same words on every page and where the prose is.

Pages that are equal but for short slots count once. Each task aligns the pages it gets; wrappers of a host then align
with each other in two steps, so a host with a third of all pages is no burden. The text of a page is
what its host's wrapper marks as content.
"""

from __future__ import annotations

import difflib
import hashlib
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables

MERGE_BUCKETS = 64
LONGEST_WRAPPER = 400
# A slot with more different texts than this varies; it bounds the size of wrappers.
MOST_TEXTS = 1000
# Boilerplate has the same words on so many different pages of a host, and on this share of them.
PAGES_FOR_BOILERPLATE = 5
BOILERPLATE_SHARE = 0.5
# Pages that differ only in slots with a smaller share of their words are copies, and count once.
OWN_SHARE = 0.05
# Groups of up to so many slots are recognised when they repeat.
LONGEST_GROUP = 4

# Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is no main text.
SET_ASIDE = frozenset("head title nav footer aside form button select option menu dialog object canvas audio video".split())
# Names of classes, ids and roles of elements whose text is no main text. Longer names count too if all their other
# words only say where the element stands: "site-footer" does, "has-sidebar" and "entry-header" do not.
SET_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar warning widget".split()
)
PLACES = frozenset("area bar block bottom box buttons container global inner left links list main outer posts primary right secondary section site top wrap wrapper".split())
# What readers write is no main text even where it is marked up as articles.
BY_READERS = frozenset("comment comments disqus related replies reply respond".split())
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)(?:>|\Z)|[!?/][^>]*(?:>|\Z))|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_IN_ARTICLE = re.compile(r"(^|/)article\b")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# How an element's text is set aside: unless an article lies in the element, or in any case.
UNLESS_ARTICLE, ALWAYS = 1, 2


@lru_cache(maxsize=10_000)
def _aside_by_name(name: str) -> int:
    parts = {part.lower() for part in _NAME_PARTS.findall(name)}
    if parts.isdisjoint(SET_ASIDE_NAMES) or not parts <= SET_ASIDE_NAMES | PLACES:
        return 0
    return UNLESS_ARTICLE if parts.isdisjoint(BY_READERS) else ALWAYS


def _label(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """The element's name in slots, and whether its text is set aside."""
    aside = 0
    if tag in SET_ASIDE or (tag == "header" and not in_article):
        aside = UNLESS_ARTICLE if tag in ("form", "header") else ALWAYS
    label = tag
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden":
            aside = ALWAYS
        elif name in ("class", "id", "role") and value.split():
            if name != "role":
                label += "." + value.split()[0]
            if tag in _HEADINGS or tag in ("html", "body") or (tag == "header" and in_article):
                continue
            found = max(map(_aside_by_name, value.split()))
            aside = max(aside, found if tag not in ("article", "main") or found == ALWAYS else 0)
    return label, aside


def text_slots(html: str) -> list[tuple[str, str, int]]:
    """(slot, text, words in links) of every block of text that is not set aside, in page order."""
    # Open elements with name, label and the elements around them that set text aside, as places in ``asides``.
    open_elements: list[tuple[str, str, tuple[int, ...]]] = []
    asides: list[int] = []
    slots: list[tuple[str, str, int, tuple[int, ...]]] = []
    pieces: list[str] = []
    linked, link_depth = 0, 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            around = open_elements[-1][2] if open_elements else ()
            if text and not any(asides[i] == ALWAYS for i in around):
                slots.append(("/".join(e[1] for e in open_elements), text, linked, around))
            pieces.clear()
        linked = 0

    for match in _TOKEN.finditer(html):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            pieces.append(text)
            if link_depth:
                linked += len(text.split())
        elif tag is not None:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    link_depth = 0 if closing else 1
                elif tag in ("br", "img"):
                    pieces.append(" ")
                continue
            close_block()
            link_depth = 0
            if closing:
                for i in range(len(open_elements) - 1, -1, -1):
                    if open_elements[i][0] == tag:
                        del open_elements[i:]
                        break
            elif tag not in VOID:
                repeats = tag in ("li", "dt", "dd", "tr", "td", "th", "option") and open_elements and open_elements[-1][0] == tag
                if repeats or (open_elements and open_elements[-1][0] == "p"):
                    open_elements.pop()  # the end tag may be left out
                label, aside = _label(tag, attributes, any(e[0] in ("article", "main") for e in open_elements))
                around = open_elements[-1][2] if open_elements else ()
                if aside:
                    around = (*around, len(asides))
                    asides.append(aside)
                elif tag in ("article", "main"):
                    for i in around:  # what holds an article is part of the page's frame, whatever its name
                        asides[i] = 0 if asides[i] == UNLESS_ARTICLE else asides[i]
                open_elements.append((tag, label, around))
    close_block()
    return [(path, text, linked) for path, text, linked, around in slots if not any(asides[i] for i in around)]


@dataclass
class Slot:
    """One slot of a wrapper. ``texts`` has the number of pages by checksum of its words, or is None in articles and where they vary freely."""

    path: str
    optional: bool
    repeated: bool
    words: int
    linked: int
    pages: int
    texts: dict[str, int] | None


def page_wrapper(html: str) -> list[Slot]:
    """The wrapper of a single page: slots and groups of slots that follow one another again are repeated ones."""
    return _wrapper_of(text_slots(html))


def _wrapper_of(slots: list[tuple[str, str, int]]) -> list[Slot]:
    wrapper: list[Slot] = []
    seen: set[tuple[str, int]] = set()
    for path, run in groupby(slots, key=lambda slot: slot[0]):
        blocks = list(run)
        words = sum(len(text.split()) for _, text, _ in blocks)
        texts = None
        if not _IN_ARTICLE.search(path):
            mark = zlib.crc32("\n".join(text for _, text, _ in blocks).encode())
            texts = {str(mark): int((path, mark) not in seen)}
            seen.add((path, mark))
        wrapper.append(Slot(path, False, len(blocks) > 1, words, sum(linked for _, _, linked in blocks), 1, texts))
        _fold_group(wrapper)
    return _shortened(wrapper)


def _again(first: Slot, other: Slot) -> Slot:
    """One repeated slot for two of the same pages."""
    return Slot(
        first.path, first.optional and other.optional, True, first.words + other.words, first.linked + other.linked,
        max(first.pages, other.pages), _all_texts(first.texts, other.texts),
    )


def _fold_group(wrapper: list[Slot]) -> None:
    """If the last slots repeat the ones before, such as heading and paragraph, keep one repeated group."""
    for size in range(2, LONGEST_GROUP + 1):
        if len(wrapper) >= 2 * size and all(wrapper[-k].path == wrapper[-k - size].path for k in range(1, size + 1)):
            wrapper[-2 * size :] = [_again(a, b) for a, b in zip(wrapper[-2 * size : -size], wrapper[-size:])]
            return


def _shortened(wrapper: list[Slot]) -> list[Slot]:
    """Endlessly varied pages: what repeats anywhere becomes one repeated slot, so that aligning stays cheap."""
    if len(wrapper) <= LONGEST_WRAPPER:
        return wrapper
    once: dict[str, Slot] = {}
    for slot in wrapper:
        once[slot.path] = _again(once[slot.path], slot) if slot.path in once else slot
    return list(once.values())


def _all_texts(a: dict[str, int] | None, b: dict[str, int] | None) -> dict[str, int] | None:
    if a is None or b is None:
        return None
    texts = dict(a)
    for mark, pages in b.items():
        texts[mark] = texts.get(mark, 0) + pages
    return texts if len(texts) <= MOST_TEXTS else None


def align(left: list[Slot], right: list[Slot]) -> list[Slot]:
    """The wrapper that both wrappers match: what only one has becomes optional."""
    if not left or not right:
        return left or right
    out: list[Slot] = []

    def both(a: Slot, b: Slot) -> Slot:
        texts = _all_texts(a.texts, b.texts)
        return Slot(a.path, a.optional or b.optional, a.repeated or b.repeated, a.words + b.words, a.linked + b.linked, a.pages + b.pages, texts)

    paths = [s.path for s in left], [s.path for s in right]
    if paths[0] == paths[1]:
        return [both(a, b) for a, b in zip(left, right)]
    for kind, a, b, c, d in difflib.SequenceMatcher(None, *paths, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [both(x, y) for x, y in zip(left[a:b], right[c:d])]
        else:
            out += [Slot(s.path, True, s.repeated, s.words, s.linked, s.pages, s.texts) for s in [*left[a:b], *right[c:d]]]
    return _shortened(out)


def main_container(wrapper: list[Slot], dropped: Collection[str] = ()) -> str:
    """The innermost element around all prose of the host, and never one inside an article or main element.

    Slots in ``dropped`` and slots that are mostly links are no prose.
    """
    prose: dict[str, int] = defaultdict(int)
    for slot in wrapper:
        prose[slot.path] += slot.words - 2 * slot.linked
    around = [path.split("/")[:-1] for path, words in prose.items() if words > 0 and path not in dropped]
    shared = os.path.commonprefix(around) if around else []
    whole = next((i + 1 for i, step in enumerate(shared) if step.split(".")[0] in ("article", "main")), len(shared))
    return "/".join(shared[:whole])


def boilerplate(wrapper: list[Slot], pages: int = 0) -> list[str]:
    """Slots outside articles with the same words on a large share of a host's different pages, where other slots differ.

    ``pages`` is the number of different pages; without it, the slot on most pages is taken to be on all.
    """
    enough = max(PAGES_FOR_BOILERPLATE, BOILERPLATE_SHARE * (pages or max((s.pages for s in wrapper), default=0)))
    by_path: dict[str, dict[str, int] | None] = {}
    for slot in wrapper:
        by_path[slot.path] = _all_texts(by_path.get(slot.path, {}), slot.texts)
    same = [path for path, texts in by_path.items() if texts is not None and min(texts.values()) >= enough]
    return sorted(same) if len(same) < len(by_path) else []


def main_text(html: str, container: str, dropped: frozenset[str]) -> str:
    """Blocks in the container, one per line, without the dropped slots. A page without that container gives all its blocks."""
    slots = [slot for slot in text_slots(html) if slot[0] not in dropped]
    inside = [text for path, text, _ in slots if path == container or path.startswith(container + "/") or not container]
    return "\n".join(inside or [text for _, text, _ in slots])


def page_digest(slots: list[tuple[str, str, int]]) -> bytes:
    """Equal for pages whose longer slots are equal; counters and dates beside a text make no other page."""
    words = [len(text.split()) for _, text, _ in slots]
    least = OWN_SHARE * sum(words)
    longer = "\n".join(f"{path}\n{text}" for (path, text, _), n in zip(slots, words) if n >= least)
    return hashlib.blake2b(longer.encode(), digest_size=16).digest()


def _pack(pages: int, wrapper: list[Slot]) -> str:
    return json.dumps([pages, [list(vars(s).values()) for s in wrapper]])


def _unpack(packed: str) -> tuple[int, list[Slot]]:
    pages, slots = json.loads(packed)
    return pages, [Slot(*values) for values in slots]


def _page_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, digest of the slots and wrapper of each page that has text."""
    for batch in tables.slices(batches, "html", most=1 << 22):
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), tables.texts_of(batch, "html")):
            if slots := text_slots(html):
                rows.append((host, page_digest(slots), _pack(1, _wrapper_of(slots))))
        hosts, digests, wrappers = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(digests, pa.binary()), pa.array(wrappers, pa.string())], names=["host", "digest", "wrapper"])


def _align_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_host: dict[str, tuple[int, list[Slot]]] = {}
        for host, packed in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
            count, merged = by_host.get(host, (0, []))
            pages, wrapper = _unpack(packed)
            by_host[host] = count + pages, align(merged, wrapper)
        yield pa.RecordBatch.from_arrays([pa.array(by_host, pa.string()), pa.array([_pack(*w) for w in by_host.values()], pa.string())], names=["host", "wrapper"])


def _merged(table: pa.Table) -> tuple[int, list[Slot]]:
    count, merged = 0, []
    for pages, wrapper in map(_unpack, sorted(table.column("wrapper").to_pylist())):
        count, merged = count + pages, align(merged, wrapper)
    return count, merged


def _merge(table: pa.Table) -> pa.Table:
    return pa.table({"host": table.column("host")[:1], "wrapper": pa.array([_pack(*_merged(table))], pa.string())})


def _rules(table: pa.Table) -> pa.Table:
    pages, wrapper = _merged(table)
    dropped = boilerplate(wrapper, pages)
    return pa.table({"host": table.column("host")[:1], "rules": pa.array([json.dumps([main_container(wrapper, dropped), dropped])], pa.string())})


def host_rules(pages: DataFrame) -> DataFrame:
    """``host`` and ``rules`` (JSON: the container and the slots to drop) from all pages; ``pages`` has ``host`` and ``html``."""
    wrappers = pages.mapInArrow(_page_wrappers, "host string, digest binary, wrapper string")
    different = wrappers.groupBy("host", "digest").agg(F.min("wrapper").alias("wrapper"))
    partial = different.select("host", "wrapper").mapInArrow(_align_pages, "host string, wrapper string")
    bucket = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_BUCKETS))
    return (
        partial.groupBy("host", bucket.alias("bucket"))
        .applyInArrow(_merge, "host string, wrapper string")
        .groupBy("host")
        .applyInArrow(_rules, "host string, rules string")
    )


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str | None, tuple[str, frozenset[str]]] = {None: ("", frozenset())}
    for batch in tables.slices(batches, "html", most=1 << 20):
        texts = []
        for rules, html in zip(batch.column("rules").to_pylist(), tables.texts_of(batch, "html")):
            if rules not in known:
                container, dropped = json.loads(rules)
                known[rules] = container, frozenset(dropped)
            texts.append(main_text(html, *known[rules]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Blocks outside articles with the same words on most pages of a host are left out. That needs five different
    pages, so on smaller hosts only the names of elements tell what is no main text. The same holds for a host on which all
    texts are far shorter than such a block. Pages without a URL or host form a host of their own. Null or empty pages, and pages without main
    text, give an empty text. Every row gives one row; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    rules = tables.stage(host_rules(rows.select("host", "html")), "host_rules")
    kind = rows.schema["page_id"].dataType.simpleString()
    # The rules are files by now, so Spark knows their size when it picks the join.
    texts = rows.join(rules, "host", "left").select("page_id", "url", "html", "rules")
    return texts.mapInArrow(_extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(tables.read(spark, data_dir, "pages"))
