"""Main text of web pages by site style trees.

The pages of one host are merged into a tree of styles: each node is a path of elements with
their classes, and records on how many pages it occurs and how varied its content is.  Content
that differs from page to page is what the site publishes; a branch that says the same almost
everywhere belongs to the template.  Elements that are made for navigation, notices, adverts,
forms and the like count as template whatever they say.  Both kinds of branches are removed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored
from .url_rules import host_of

MIN_PAGES = 10
MIN_IMPORTANCE = 0.2

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*>?", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TEMPLATE_ELEMENTS = set("aside button footer form head label legend menu nav option".split())
TEMPLATE_NAMES = set("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
                     "consent contentinfo cookie cookies dialog disqus footer form gdpr header login masthead menu modal "
                     "nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies search "
                     "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that say nothing about what an element holds, so "site-header" is a header and "entry-header" isn't.
PLAIN_NAMES = set("area bar block body bottom box container content global inner item items left link links list main outer right "
                  "section site text title top wrap wrapper".split())
NEGATIONS = {"no", "has", "with", "without", "hide", "open"}
HEAD_ELEMENTS = set("base basefont bgsound head html link meta noscript script style template title".split())
HOLDERS = {"html", "body", "main", "article"}  # never judged by their names
# Elements that hold the page or article, and headings, which go only with the branch they stand in.
KEPT_NODES = r"(^|/)(html|body|main|article)(\.[^/]*)?$|^(?!(html[^/]*/)?(body[^/]*/)?h[1-6]).*/h[1-6](\.[^/]*)?$"
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}}
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                       "ol p pre section table ul".split())


def names_template(token: str) -> bool:
    """Whether a class or id stands for a part of the template, also as a compound like "cookie-banner"."""
    parts = [p for p in re.split(r"[-_]+|\d+", token) if p]
    if token in TEMPLATE_NAMES or not parts:
        return token in TEMPLATE_NAMES
    if parts[-1] in ("comment", "comments") and parts[0] not in NEGATIONS:
        return True
    return any(p in TEMPLATE_NAMES for p in parts) and all(p in TEMPLATE_NAMES or p in PLAIN_NAMES for p in parts)


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """The text blocks of a page in order: path of elements, text, and whether it is in an
    element made for the template."""
    blocks, words = [], []
    stack: list[tuple[str, str, bool]] = []

    def end_block():
        text = " ".join("".join(words).split())
        if text:
            blocks.append(("/".join(style for _, style, _ in stack), text, any(t for _, _, t in stack)))
        words.clear()

    def put(data: str):
        if data:
            words.append(html.unescape(data))

    at = 0
    for m in MARKUP.finditer(page):
        put(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            words.append(" ")
        if name and not m[2] and name not in HEAD_ELEMENTS and stack and stack[-1][0] == "head":
            end_block()
            stack.pop()
        if not name or name in VOID and name != "hr":
            continue
        names, tokens = set(), set()
        if not m[2] and m[4]:
            for _, *values in ATTRIBUTE.findall(m[4]):
                value = "".join(values).lower()
                names.update(re.findall(r"[a-z]+", value))
                tokens.update(value.split())
        if any(n in ("article", "main") for n, _, _ in stack):
            tokens = {t for t in tokens if "header" not in t}
        elif name == "header":
            tokens.add("header")
        unwanted = name in TEMPLATE_ELEMENTS or name not in HOLDERS and any(map(names_template, tokens))
        if name in INLINE:
            inside = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name and stack[i][2]), None)
            if m[2] and inside is not None and all(n in INLINE for n, _, _ in stack[inside:]):
                end_block()
                del stack[inside:]
            elif unwanted and not m[2]:
                end_block()
                stack.append((name, name, True))
            continue
        end_block()
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        closing = SELF_CLOSING.get(name, set()) | ({"p"} if name in CLOSES_PARAGRAPH else set())
        while stack and stack[-1][0] in closing:
            stack.pop()
        if name != "hr":
            stack.append((name, ".".join([name, *sorted(names)]), unwanted))
    put(page[at:])
    end_block()
    return blocks


def _branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of each page's tree with a hash of what they say."""
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"], strict=True):
            said: dict[str, list[str]] = {}
            everything, article = [], []
            for path, text, unwanted in text_blocks(page):
                if not unwanted:
                    steps = path.split("/")
                    everything.append(text)
                    if any(step.split(".")[0] in ("main", "article") for step in steps):
                        article.append(text)
                    for i in range(len(steps)):
                        said.setdefault("/".join(steps[:i + 1]), []).append(text)
            whole, half = "\n".join(article or everything), sum(map(len, everything)) / 2
            rows += [(host, node, "\n".join(texts), whole, int(sum(map(len, texts)) > half)) for node, texts in said.items()]
        nodes = pd.DataFrame(rows, columns=["host", "node", "content", "page", "most"])
        nodes["content"] = pd.util.hash_array(nodes["content"].to_numpy(dtype=object)).astype("int64")
        nodes["page"] = pd.util.hash_array(nodes["page"].to_numpy(dtype=object)).astype("int64")
        yield nodes


def style_tree(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host and node: ``pages`` it occurs on and its ``importance``, for nodes on at least
    ``min_pages`` different pages of the host.

    Importance is the entropy of the node's content over the pages, relative to pages that all
    differ: 0 if all say the same, 1 if each says something else.  Pages with the same article, or
    without one the same text, count once.  ``kept`` marks nodes that are no template however
    low their importance: they hold the article, or most of the text of most pages and not always
    the same, or are headings.
    ``pages`` has ``host`` and ``html``.
    """
    nodes = pages.mapInPandas(_branches, "host string, node string, content long, page long, most int").groupBy(
        "host", "node", "content", "page").agg(F.max("most").alias("most"))
    said = nodes.groupBy("host", "node", "content").agg(F.count(F.lit(1)).alias("n"), F.sum("most").alias("most"))
    return said.groupBy("host", "node").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("repeated"),
        (F.col("node").rlike(KEPT_NODES) | ((2 * F.sum("most") > F.sum("n")) & (F.count(F.lit(1)) > 1))).alias("kept")).where(
        F.col("pages") >= min_pages).select(
        "host", "node", "pages", "kept", (1 - F.col("repeated") / (F.col("pages") * F.ln("pages"))).alias("importance"))


def _main_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for page, template in zip(batch["_html"], batch["_template"], strict=True):
            removed = tuple(f"{node}/" for node in template) if template is not None else ()
            texts.append("\n".join(text for path, text, unwanted in text_blocks(page)
                                   if not unwanted and not f"{path}/".startswith(removed)))
        yield batch.drop(columns=["_html", "_template"]).assign(text=texts)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The key, URL and main ``text`` of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line breaks in page order.  Null and empty pages have an empty text.  Pages with
    no URL form one site.  Repeated rows each give a row; an empty table gives none.

    The template nodes, which are few, are stored before they are joined, so that Spark knows
    their size and broadcasts them only if they are small.
    """
    sites = pages.select(F.coalesce(host_of(F.col(url)), F.lit("")).alias("host"),
                         F.coalesce(F.col(page), F.lit("")).alias("html"))
    template = stored(style_tree(sites).where((F.col("importance") < MIN_IMPORTANCE) & ~F.col("kept")).groupBy(
        F.col("host").alias("_host")).agg(F.collect_list("node").alias("_template")), "site_templates")
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"),
                        F.coalesce(F.col(page), F.lit("")).alias("_html"))
    joined = rows.join(template, F.coalesce(host_of(F.col("_url")), F.lit("")) == F.col("_host"), "left").drop("_host")
    kinds = dict(joined.dtypes)
    return joined.mapInPandas(_main_text, f"_key {kinds['_key']}, _url string, text string").select(
        F.col("_key").alias(key), F.col("_url").alias(url), "text")
