"""Extract the main text of web pages by removing what a site repeats.

Every element's subtree is hashed by the text in it and counted per host.
Subtrees that recur on many pages are the site's template and go, unless they
lie in an article.  Of what is left, elements whose tag or class says that they
are no article text (menus, forms, adverts, comments, ...) go too, as their
content may change from page to page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import written

TEMPLATE_PAGES = 10  # different pages of a host on which a subtree must recur to count as template
TEMPLATE_SHARE = 0.25  # and the share of the host's different pages that these must be

# A tag ends at the first ">" outside quoted attribute values; an unclosed one takes the rest of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s]*+))?")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
_CONTAINERS = frozenset("div section article main nav aside header footer form ul ol dl table figure details dialog menu fieldset button".split())
_NO_TEXT = frozenset("nav aside footer menu dialog button fieldset".split())
_ARTICLE = frozenset(("article", "main"))
# Names that a class or role gives to what is no article text.  These hold wherever they stand:
_NEVER_TEXT = frozenset(
    "comment comments comment-list comments-area comment-section comments-section post-comments user-comments reader-comments disqus disqus-thread respond replies "
    "ad ads advert adverts advertisement advertising ad-slot ad-container ad-banner sponsored sponsor promo promotion "
    "cookie cookies cookie-notice cookie-banner cookie-consent consent gdpr notice site-notice popup modal newsletter newsletter-signup subscribe signup".split()
)
# These not around an article:
_NO_TEXT_NAMES = frozenset(
    "nav navbar navigation menu main-menu site-nav breadcrumb breadcrumbs pagination pager sidebar side-bar footer site-footer page-footer topbar toolbar overlay "
    "related related-posts recommended share sharing share-buttons social social-links widget search search-form login contentinfo complementary".split()
)
# These neither around an article nor in one, where they hold its headline:
_HEADERS = frozenset("header site-header page-header masthead banner".split())


def _attributes(written: str) -> tuple[set[str], bool]:
    """The names that a tag's class and role give it, and whether it is hidden."""
    names, hidden = set(), False
    for name, value in _ATTRIBUTE.findall(written):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "role"):
            names.update(value.replace("_", "-").split())
        hidden |= name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in "".join(value.split())
    return names, hidden


def page_parts(html: str) -> list[tuple[str, int | None, bool]]:
    """Cut a page into blocks: the text, a hash of the subtree it stands in, and whether its elements may hold article text.

    The subtree is that of the nearest element around the block, since any
    larger subtree recurs only together with it.  Blocks beside an article, or
    in no element, are subtrees of their own; those in an article have none.
    """
    blocks: list[tuple[list[str], int, str]] = [([], 0, "")]  # raw text pieces, innermost container, tag
    parents, tags, articles, dropped, named = [0], ["html"], [False], [False], [False]  # containers by number
    open_at, open_tags = [0], Counter()
    at = 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            blocks[-1][0].append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            blocks[-1][0].append("\0")
            continue
        if tag in _CONTAINERS:
            if m[2]:
                while open_tags[tag]:
                    closed = tags[open_at.pop()]
                    open_tags[closed] -= 1
                    if closed == tag:
                        break
            elif not m[4].endswith("/"):
                parent = open_at[-1]
                names, hidden = _attributes(m[4]) if m[4] else ((), False)
                gone = dropped[parent] or hidden or tag in _NO_TEXT or not _NEVER_TEXT.isdisjoint(names)
                inside = articles[parent]
                parents.append(parent)
                tags.append(tag)
                dropped.append(gone)
                articles.append(inside or tag in _ARTICLE and not gone)
                # Forms wrap whole pages on some sites, so they are judged like names.
                named.append(tag == "form" or not _NO_TEXT_NAMES.isdisjoint(names) or not inside and (tag == "header" or not _HEADERS.isdisjoint(names)))
                open_at.append(len(tags) - 1)
                open_tags[tag] += 1
        blocks.append(([], open_at[-1], "" if m[2] else tag))
    if at < len(html):
        blocks[-1][0].append(html[at:])

    around = [False] * len(tags)  # elements that hold an article
    for n in range(len(tags) - 1, 0, -1):
        around[parents[n]] |= around[n] or articles[n] and not articles[parents[n]]
    around[0] = True
    for n in range(1, len(tags)):
        dropped[n] |= dropped[parents[n]] or named[n] and not around[n]
    found, subtrees = [], [0] * len(tags)
    for pieces, n, tag in blocks:
        text = " ".join(unescape("".join(pieces).replace("\0", " ")).split())
        if text:
            digest = blake2b(f"{tag}\0{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest()
            found.append((text, int.from_bytes(digest, "little"), n))
            subtrees[n] += found[-1][1]
    for n in range(len(tags) - 1, 0, -1):
        subtrees[parents[n]] += subtrees[n]

    def subtree(key: int, n: int) -> int | None:
        if articles[n]:
            return None
        return ((key if around[n] else subtrees[n]) + (1 << 63)) % (1 << 64) - (1 << 63)

    return [(text, subtree(key, n), not dropped[n]) for text, key, n in found]


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    template_pages: int = TEMPLATE_PAGES,
    template_share: float = TEMPLATE_SHARE,
) -> DataFrame:
    """The article text of every page, without menus, headers, footers, adverts, forms, comments and markup.

    Returns one row per row of ``pages``: ``id_col``, ``url_col``, ``text``
    and ``n_chars``.  White space within a block becomes one space and blocks
    are joined by one space, in page order.

    * A subtree recurs if it stands on ``template_pages`` different pages of the
      host and on the share ``template_share`` of them; no text in an article is removed for that.
    * Null or empty html, or a page without article text, gives an empty text.
    * Pages without a host in their url share one group of templates.
    * Pages of a host with the same text count once, however often they are served.
    * Repeated rows and null ids get a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("key", pa.int64()), ("may", pa.bool_())]))
        for batch in batches:
            parts = [[{"text": t, "key": k, "may": m} for t, k, m in page_parts(h or "")] for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts, kind)], ["id", "url", "parts"])

    id_type = pages.schema[id_col].dataType.simpleString()
    parsed = written(
        pages.select(id_col, url_col, html_col)
        .mapInArrow(run, f"id {id_type}, url string, parts array<struct<text:string,key:bigint,may:boolean>>")
        .withColumn("page", F.xxhash64("parts.text"))
        .withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))),
        "page-parts",
    )
    blocks = parsed.select("host", "page", F.explode(F.array_distinct("parts.key")).alias("key")).where("key is not null")
    hosts = parsed.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    recurring = blocks.groupBy("host", "key").agg(F.count_distinct("page").alias("found")).where(F.col("found") >= template_pages)
    # Each stands on a fixed share of the host's pages, so a host's list is no longer than a few pages' blocks.
    template = written(
        recurring.join(hosts, "host").where(F.col("found") >= template_share * F.col("pages")).groupBy("host").agg(F.collect_list("key").alias("template")),
        "page-templates",
    )
    kept = F.expr("filter(parts, p -> p.may and not coalesce(array_contains(template, p.key), false))")
    return (
        parsed.join(template, "host", "left")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(F.transform(kept, lambda p: p["text"]), " ").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
