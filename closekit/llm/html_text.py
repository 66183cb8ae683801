"""The main text of web pages.

A page is read once into blocks: runs of text between block elements. Markup
says what most of them are: menus, headers, footers, sidebars, forms, adverts,
notices and comments go. Sites also repeat parts that no tag gives away. Every
block outside the articles therefore has a hash of its text and the elements
around it, Spark counts on how many pages of a host each hash occurs, and blocks
that recur across many of them are the site's template. What an article element
holds stays, even if a host publishes it twice. It is the main text if it is most
of what is left; else the articles may be mere teasers, and all that is left counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.llm.tables import extended, staged

#: A block is a host's template if at least this many of its pages, and this share of them, have it.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1

#: Elements whose content is no text of the page.
DROPPED = frozenset(
    "script style noscript template head nav header footer aside form button select textarea iframe svg canvas "
    "object audio video dialog menu".split()
)
#: Classes, ids and roles that mark such parts. Only whole names count: `has-sidebar` is a page's layout.
MARKS = frozenset(
    "ad ads advert adverts advertisement ad-banner ad-container ad-slot sponsored promo banner nav navbar navigation menu "
    "main-menu main-nav nav-menu site-nav breadcrumb breadcrumbs header site-header footer site-footer sidebar widget-area "
    "cookie cookies cookie-banner cookie-consent cookie-notice consent notice newsletter newsletter-signup subscribe popup "
    "modal share share-buttons social social-links social-share related related-articles related-posts comment comments "
    "comment-list comment-respond comments-area disqus disqus_thread contentinfo complementary search search-box search-form".split()
)
#: Elements that do not interrupt a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open one of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset(("article", "main"))
#: Elements of running text. In an article no mark takes them or a part of them away.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
#: The same groups for a tag with a quote that is never closed.
_LOOSE_TAG = re.compile(r"<()(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _tokens(html: str) -> Iterator[re.Match[str]]:
    """Tags, comments and raw elements in order. A `<` that nothing closes is text, and is looked at once."""
    last = html.rfind(">")
    at = html.find("<")
    while at >= 0:
        token = None
        if at < last or html.startswith("<!--", at):
            token = _TOKEN.match(html, at) or _LOOSE_TAG.match(html, at)
        if token:
            yield token
        at = html.find("<", token.end() if token else at + 1)


def marked(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role names a part that is no main text; in an article, ids are link targets and don't."""
    return any(
        not MARKS.isdisjoint(value.strip("\"'").lower().split())
        for name, value in _ATTRIBUTE.findall(attributes)
        if not (in_article and name.lower() == "id")
    )


def page_blocks(html: str) -> list[tuple[str, bool, int]]:
    """The blocks of a page in order: text, whether an article or main element holds it, hash.

    Parts that markup names as no main text are left out, but a class, id or
    role never takes away an element that holds an article or main element.
    References are decoded and white space in a block becomes single blanks.
    """
    found: list[tuple[list[tuple[str, int]], bool, int]] = []
    parts: list[tuple[str, int]] = []  # texts, each with the innermost marked element around it
    # open elements, whether each drops what it holds, the marked one around, and a checksum of the path there
    stack: list[tuple[str, bool, int, int]] = []
    count: Counter[str] = Counter()  # how many elements of a name are open
    leaves = [False]  # whether each marked element is left out; the first stands for none
    dropped = held = at = 0

    def add(text: str) -> None:
        parts.append((text, stack[-1][2] if stack else 0))

    def finish() -> None:
        if parts:
            found.append((parts.copy(), held > 0, stack[-1][3] if stack else 0))
            parts.clear()

    def close(depth: int) -> None:
        nonlocal dropped, held
        for name, drops, *_ in stack[depth:]:
            count[name] -= 1
            dropped -= drops
            held -= name in MAIN
        del stack[depth:]

    for token in _tokens(html):
        if not dropped and token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br" and not dropped:
            add(" ")
        if not dropped and name not in INLINE:
            finish()
        if token[2]:
            if count[name]:
                close(next(n for n in range(len(stack) - 1, -1, -1) if stack[n][0] == name))
            continue
        if name in CLOSES_ITSELF:
            depth = len(stack) - 1
            while depth > 0 and stack[depth][0] in INLINE:
                depth -= 1
            if depth >= 0 and stack[depth][0] == name:
                close(depth)
        if name in VOID or token[4].endswith("/"):
            continue
        drops, mark = name in DROPPED, stack[-1][2] if stack else 0
        if name in MAIN and not dropped:
            for outer, _, around, _ in reversed(stack):
                leaves[around] = False
                if outer in MAIN:
                    break
        elif not drops and name not in ("html", "body") and token[4] and marked(token[4], held > 0):
            if not (held and (name in PROSE or name in INLINE and any(count[x] for x in PROSE))):
                mark = len(leaves)
                leaves.append(True)
        path = stack[-1][3] if stack else 0
        stack.append((name, drops, mark, path if name in INLINE else crc32(name.encode("utf-8", "replace"), path)))
        count[name] += 1
        dropped += drops
        held += name in MAIN
    if not dropped:
        add(html[at:])
        finish()

    blocks: list[tuple[str, bool, int]] = []
    for texts, in_article, path in found:
        text = " ".join(unescape("".join(text for text, mark in texts if not leaves[mark])).split())
        if text:
            digest = blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=8).digest()
            blocks.append((text, in_article, int.from_bytes(digest, "little", signed=True)))
    return blocks


def host(url: Column) -> Column:
    """The host of a URL in lower case, without a port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[^/?#]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1))


def main_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """The main text of each page: `key`, url and text, the blocks joined by line breaks.

    `pages` has `key`, url and html. A null or empty page, or one without
    main text, has an empty text. Repeated rows each keep their own text. Blocks
    outside article and main elements go if they are the host's template. If the
    articles hold most of what is left, only they count; else all of it does.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = [page_blocks(html) if html else [] for html in batch.html]
            articles = [[text for text, in_article, _ in blocks if in_article] for blocks in found]
            # templates only take from the rest: where an article outweighs all of it, they can't change the outcome
            clear = [2 * sum(map(len, a)) > sum(len(b[0]) for b in blocks) for a, blocks in zip(articles, found, strict=True)]
            yield pd.DataFrame(
                {
                    "key": batch.key,
                    "url": batch.url,
                    "host": batch.host,
                    "article": ["\n".join(a) if c else None for a, c in zip(articles, clear, strict=True)],
                    "texts": [[] if c else [b[0] for b in blocks] for blocks, c in zip(found, clear, strict=True)],
                    "hashes": [
                        [None if b[1] else b[2] for b in blocks if not (c and b[1])] for blocks, c in zip(found, clear, strict=True)
                    ],
                    "row": range(row, row + len(batch)),
                }
            )
            row += len(batch)

    source = pages.select(F.col(key).alias("key"), "url", "html", host(F.col("url")).alias("host"))
    fields = "host string, article string, texts array<string>, hashes array<bigint>, row long"
    schema = extended(source.select("key", "url").schema, fields)
    found = staged(source.mapInPandas(read, schema), "page-blocks")

    # one host may have a third of all pages: both counts are summed up before they are shuffled
    seen = found.select("host", F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash")).groupBy("host", "hash")
    pages_of = found.groupBy("host").agg(F.count("*").alias("pages"))
    templates = (
        seen.agg(F.count("*").alias("on"))
        .where(F.col("on") >= TEMPLATE_PAGES)
        .join(pages_of, "host")
        .where(F.col("on") >= F.col("pages") * TEMPLATE_SHARE)
        .select("host", "hash")
    )
    unclear = found.where(F.col("article").isNull())
    blocks = unclear.select("row", "host", F.posexplode(F.arrays_zip("texts", "hashes")).alias("place", "block"))
    size, in_article = F.length("text"), F.col("hash").isNull()
    own = (
        blocks.select("row", "host", "place", F.col("block.texts").alias("text"), F.col("block.hashes").alias("hash"))
        .join(templates, ["host", "hash"], "left_anti")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "text", in_article.alias("in_article")))).alias("kept"),
            (F.sum(F.when(in_article, size).otherwise(-size)) > 0).alias("mostly_article"),
        )
        .select("row", F.filter("kept", lambda block: block.in_article | ~F.col("mostly_article")).alias("kept"))
        .select("row", F.array_join("kept.text", "\n").alias("text"))
    )
    return (
        found.where(F.col("article").isNotNull())
        .select("key", "url", F.col("article").alias("text"))
        .unionByName(unclear.join(own, "row", "left").select("key", "url", F.coalesce("text", F.lit("")).alias("text")))
        .withColumnRenamed("key", key)
    )
