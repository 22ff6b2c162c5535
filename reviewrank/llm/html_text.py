"""The main text of web pages.

Tags and class names tell what is certainly no text of the page, such as menus and forms.
What they do not tell is found by comparing the pages of a host: their token streams form
one suffix array, and long runs that repeat across distinct pages are boilerplate. Where a
page marks its article, paragraphs, headings and lists in it are the article's own, even if
other pages quote them, and only blocks without such a role are compared.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewrank.llm.line_dedup import deeper_ranks, shared_symbols
from reviewrank.llm.texts import map_texts
from reviewrank.session import materialize

#: Elements whose content is no text of the page, read up to their end tag.
_RAW = "script|style|template|noscript|textarea|select|iframe|object|svg|math|title|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements inside a line of text; all others start a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that are something other than the article, and forms, which may also wrap a whole page.
_SIDE = frozenset("nav header footer aside dialog menu".split())
_FORMS = frozenset(("form", "fieldset"))
#: Whole names in a class, id or role that mark readers' comments, advertisements and other parts.
_COMMENTS = frozenset(
    "comment comments comments-area comments-section comment-list commentlist comment-respond disqus disqus_thread"
    " reply replies respond".split()
)
_ADS = frozenset(
    "ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-wrapper sponsor sponsored".split()
)
_OTHERS = frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner cookie-consent cookie-notice"
    " dialog footer form menu modal nav nav-menu navbar navigation newsletter newsletter-signup notice notices popup promo"
    " related related-articles related-posts search share share-buttons sharing sidebar site-footer social social-links"
    " social-share subscribe toolbar widget widget-area".split()
)
#: Joined names for the same, such as ``cookie-bar`` and ``user-comments``.
_JOINED = re.compile(
    r"(?:(?P<ad>ads?|advert|advertisement)|cookies?)[-_](?:area|banner|bar|block|box|consent|container|message|notice|overlay"
    r"|popup|slot|space|unit|wrapper)|(?!(?:has|no|with|without)[-_])[a-z0-9]+[-_](?P<comments>comments)"
)
_MAIN = frozenset(("article", "main"))
#: Elements that say nothing about the role of the text directly in them.
_PLAIN = frozenset("div section center figure".split())
#: Elements that hold the page's text by definition.
_WHOLE = frozenset(("html", "body", "main"))
_HOST = r"^[a-zA-Z][\w+.-]*://([^/?#]*)"


_UNMARKED = (False, frozenset(), frozenset())


def _marks(attributes: str) -> tuple[bool, frozenset[str], frozenset[str]]:
    """Whether attributes mark the main part, and the whole names in their class and role, and in their id."""
    if "=" not in attributes:
        return _UNMARKED
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
    if not found:
        return _UNMARKED
    names = f"{found.get('class', '')} {found.get('role', '')}".split()
    if any(v in ("header", "site-header", "page-header") for v in found.values()):
        names.append("banner")
    names += ["ads" if m["ad"] else m["comments"] or "notice" for m in map(_JOINED.fullmatch, names) if m]
    return found.get("role") == "main", frozenset(names), frozenset(found.get("id", "").split())


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """The page's blocks of text in order, and whether each may be boilerplate for all that the page says.

    With a marked main part only its blocks are returned. An element that holds every marked
    part is a frame around them, whatever its class says.
    """
    tokens = list(_TOKEN.finditer(page))
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, t in enumerate(tokens):
        if name := (t[3] or "").lower():
            if not t[2]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                ends[opened[name].pop()] = i
    marks: dict[int, tuple[bool, frozenset[str], frozenset[str]]] = {}
    articles: list[int] = []
    aside_until = -1
    for i, t in enumerate(tokens):
        if (name := (t[3] or "").lower()) and not t[2]:
            main, names, ids = marks[i] = _marks(t[4])
            if i > aside_until:
                if name in _SIDE or (name not in _WHOLE and (names | ids) & _COMMENTS):
                    aside_until = ends.get(i, i + 1)
                elif main or name in _MAIN:
                    articles.append(i)

    def apart(i: int, name: str, inside: bool) -> bool:
        """Whether the element that starts at token ``i`` is something other than the article."""
        _, names, ids = marks[i]
        if name in _SIDE or name in _WHOLE:
            return name in _SIDE
        if (names | ids) & _COMMENTS:
            return True
        if articles and i <= articles[0] and ends.get(i, i + 1) >= articles[-1]:
            return False
        # In an article, ids name its sections: "search" or "cookies" may be what it is about.
        others = names if inside else names | ids
        return bool((names | ids) & _ADS) or (name != "article" and (name in _FORMS or bool(others & _OTHERS)))

    blocks: list[tuple[str, bool, str]] = []
    line: list[str] = []
    holder = ""
    main_until = skip_until = -1

    def close(inside: bool) -> None:
        if text := " ".join("".join(line).split()):
            blocks.append((text, inside, holder))
        line.clear()

    at = 0
    for i, t in enumerate([*tokens, None]):
        inside, skipped = i <= main_until, i <= skip_until
        if not skipped:
            line.append(html.unescape(page[at : t.start() if t else len(page)]))
        at = t.end() if t else at
        name = (t[3] or "").lower() if t else ""
        if name in _INLINE:
            if t[2] or skipped or not t[4]:
                continue
        if name == "br":
            line.append(" ")
        elif name or not t:
            if not (name in _INLINE):
                close(inside)
                holder = "" if not t or t[2] else name
        if name and not t[2] and not skipped:
            if apart(i, name, inside):
                # Without an end tag only the text up to the next tag belongs to the element.
                skip_until = ends.get(i, i + 1)
            elif (marks[i][0] or name in _MAIN) and not inside:
                main_until = ends.get(i, len(tokens))
    marked = any(inside for _, inside, _ in blocks)
    return [(text, not marked or holder in _PLAIN) for text, inside, holder in blocks if inside or not marked]


def _repeated_words(pages: DataFrame, min_tokens: int, min_pages: int) -> DataFrame:
    """Words of runs that repeat across the pages of a host: ``_page`` and ``_drop`` (``block`` and ``word`` numbers)."""

    def start():
        def doubtful(page: str) -> list[dict]:
            blocks = page_blocks(page)
            longest = sorted(range(len(blocks)), key=lambda i: -len(blocks[i][0]))[:2]
            # The longest other block tells pages apart: copies of one page have it in common.
            beside = lambda i: xxh64_intdigest(next((blocks[j][0] for j in longest if j != i), ""))
            return [
                {"block": i, "beside": beside(i) >> 1, "text": text}
                for i, (text, doubt) in enumerate(blocks)
                if doubt and text.count(" ") + 1 >= min_tokens
            ]

        kind = pa.list_(pa.struct([("block", pa.int32()), ("beside", pa.int64()), ("text", pa.string())]))
        return lambda texts: {"blocks": pa.array([doubtful(t or "") for t in texts], kind)}

    found = map_texts(pages, start, "blocks array<struct<block: int, beside: bigint, text: string>>", "_page", "_host", text="html")
    blocks = found.select("_page", "_host", F.inline("blocks"))
    words = blocks.select("_page", "_host", "block", "beside", F.posexplode(F.split("text", " ")).alias("_pos", "_word"))
    symbols = words.select(
        "_page", "block", "_pos", "beside", F.xxhash64("_host", "_word").alias("_a"), F.hash("_word").cast("long").alias("_b")
    )
    symbols = materialize(symbols)
    # Each block is a sequence of its own, so no run crosses its borders.
    sequence, depth = ["_page", "block"], 1
    suffixes = shared_symbols(symbols.drop("beside"))
    while depth < min_tokens:
        step = min(depth, min_tokens - depth)
        suffixes, depth = deeper_ranks(suffixes, sequence, step), depth + step
    # One row for each run and distinct page, then one for each run, so a frequent run meets in no single task.
    besides = symbols.select(*sequence, "beside").distinct()
    pages_of = suffixes.select("_rank", *sequence).distinct().join(besides, sequence).select("_rank", "beside").distinct()
    common = pages_of.groupBy("_rank").count().where(F.col("count") >= min_pages)
    covered = suffixes.join(common, "_rank").select(
        "_page", F.explode(F.transform(F.sequence("_pos", F.col("_pos") + min_tokens - 1), lambda w: F.struct("block", w.alias("word")))).alias("w")
    )
    return covered.groupBy("_page").agg(F.collect_set("w").alias("_drop"))


def extract_main_text(pages: DataFrame, min_tokens: int = 8, min_pages: int = 3) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    ``pages`` has ``page_id``, ``url`` and ``html``. Blocks are joined in page order by one
    space, and white space inside a block becomes one space. A null or empty page has an
    empty text, and repeated rows are treated alike. Runs of ``min_tokens`` tokens in one
    block are removed if at least ``min_pages`` distinct pages of the host hold them, unless
    nothing else would be left. Copies of a page do not count as distinct.
    """
    host = F.coalesce(F.regexp_extract("url", _HOST, 1), F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("_page"), host.alias("_host"))
    drop = _repeated_words(keyed, min_tokens, min_pages)
    joined = keyed.join(drop, "_page", "left").select("page_id", "url", F.struct("html", "_drop").alias("page"))

    def start():
        def text(page: dict) -> str:
            blocks = [b for b, _ in page_blocks(page["html"] or "")]
            if not page["_drop"]:
                return " ".join(blocks)
            gone = {(w["block"], w["word"]) for w in page["_drop"]}
            kept = [" ".join(w for k, w in enumerate(b.split(" ")) if (i, k) not in gone) for i, b in enumerate(blocks)]
            return " ".join(filter(None, kept)) or " ".join(blocks)

        return lambda rows: {"text": pa.array(map(text, rows), pa.string())}

    return map_texts(joined, start, "text string", "page_id", "url", text="page").withColumn("n_chars", F.length("text").cast("long"))
