"""Main text of web pages, by wrappers inferred per host.

Pages of one host share templates.  Each page is read as a stream of tags and
texts, and the streams of a host are aligned one after another into a wrapper:
a regular expression without alternatives, in which what only some pages have
is optional, what repeats is a repeated group, and texts are slots.  Each slot
knows how much text it holds, how much of that is links, and whether it ever
changes.  From this follows which of a page's slots are its article.
"""

from __future__ import annotations

import functools
import html
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.llm.common import computed, read_table, spread
from airlayer.operators.joins import join_dimension

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements that start a text block of their own.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary"
    " table tbody tfoot thead tr ul".split()
)
#: Elements whose content is no text of the page.
SILENT = set("script style template noscript iframe object svg canvas textarea select title".split())
#: Inline elements that part words.
PARTING = {"br", "td", "th"}
#: Elements that a new one of the same group ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements, and words in class, id or role, that are never the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "header"}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disclaimer footer form hidden login masthead menu modal nav navbar navigation newsletter notice notices"
    " pagination popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split()
)
COMMENT_WORDS = set("comment comments commentlist discussion disqus replies reply responses".split())
ASIDE_WORDS |= COMMENT_WORDS
#: Words of names that tell how a layout looks, such as has-sidebar or no-comments.
STATE_WORDS = set("has no not with without show hide open closed enabled disabled overflow layout template".split())
#: Pages that must agree on a text before it counts as part of the template.
TEMPLATE_PAGES = 5

Block = tuple[tuple[str, ...], str, int]


def symbol(tag: str, attributes: str) -> str:
    """An element's name with its class, id and role names, without digits."""
    if "=" not in attributes:
        return tag
    names = " ".join("".join(m) for m in NAMED.findall(attributes)).lower()
    plain = {"-".join(re.findall(r"[^\W\d_]+", name)) for name in names.split()}
    return ".".join([tag, *sorted(plain - {""})])


def text_blocks(page: str | None) -> list[Block]:
    """The page's texts in order: where each stands, its words joined by single
    spaces, and how many of its characters are links."""
    page = page or ""
    blocks: list[Block] = []
    path, parts, linked, in_link, silent, at = [], [], 0, False, "", 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(path), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for found in TOKEN.finditer(page):
        closing, tag = found[1], (found[2] or "").lower()
        if silent:
            if closing and tag == silent:
                silent, at = "", found.end()
            continue
        if found.start() > at:
            parts.append(page[at : found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        if tag in SILENT:
            silent = "" if closing or found[3].endswith("/") else tag
        elif tag == "a":
            in_link = not closing
        elif tag in PARTING:
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            open_tags = [s.partition(".")[0] for s in path]
            if closing:
                if tag in open_tags:
                    del path[len(path) - 1 - open_tags[::-1].index(tag) :]
            else:
                while open_tags and (open_tags[-1] in {"p"} | HEADINGS or open_tags[-1] in ENDED_BY.get(tag, ())):
                    open_tags.pop()
                    path.pop()
                if tag != "hr":
                    path.append(symbol(tag, found[3]))
    if not silent:
        parts.append(page[at:])
    flush()
    return blocks


def group(name: str) -> dict:
    """An empty group of a wrapper.  ``pages`` tells whether it is optional."""
    return {"name": name, "pages": 1, "repeated": False, "text": None, "slot": False, "chars": 0, "linked": 0, "parts": []}


def page_wrapper(blocks: list[Block]) -> dict:
    """One page as a wrapper, with neighbours of the same name folded into one
    repeated group."""
    root = group("")
    for path, text, linked in blocks:
        node, fresh = root, False
        for name in path:
            if fresh or not node["parts"] or node["parts"][-1]["name"] != name:
                node["parts"].append(group(name))
                fresh = True
            node = node["parts"][-1]
        if node["chars"]:
            node["repeated"], node["slot"] = True, node["slot"] or node["text"] != text
        node["text"] = text if not node["slot"] else None
        node["chars"] += len(text)
        node["linked"] += linked
    return root


def align(wrapper: dict, other: dict) -> None:
    """Widen ``wrapper`` until it also matches what ``other`` matches."""
    if other["chars"]:
        wrapper["slot"] |= other["slot"] or bool(wrapper["chars"]) and wrapper["text"] != other["text"]
        wrapper["text"] = None if wrapper["slot"] else other["text"]
    for count in ("pages", "chars", "linked"):
        wrapper[count] += other[count]
    wrapper["repeated"] |= other["repeated"]
    parts, at = wrapper["parts"], 0
    for part in other["parts"]:
        same = next((i for i in range(at, len(parts)) if parts[i]["name"] == part["name"]), None)
        # A part that the wrapper has earlier only is a matter of order, not a new group.
        if same is None:
            same = next((i for i in range(at) if parts[i]["name"] == part["name"]), None)
        if same is None:
            parts.insert(at, part)
            at += 1
        else:
            align(parts[same], part)
            at = max(at, same + 1)


def has_word(name: str, words: set[str]) -> bool:
    """Whether a class, id or role of the element names one of the words, other
    than as a state of the layout."""
    named = (set(part.split("-")) for part in name.split(".")[1:])
    return any(not words.isdisjoint(part) and STATE_WORDS.isdisjoint(part) for part in named)


def is_aside(name: str) -> bool:
    tag = name.partition(".")[0]
    if tag in ("html", "body", "main"):
        return False
    return tag in ASIDE_TAGS or has_word(name, COMMENT_WORDS if tag == "article" else ASIDE_WORDS)


def is_main(name: str) -> bool:
    return name.partition(".")[0] in ("article", "main") or has_word(name, {"main"})


def usual_lengths(wrapper: dict) -> dict[str, int]:
    """For each path of the wrapper, how much text a page usually has there.

    Mere links are left out; texts that never change count as 0.
    """
    found: dict[str, int] = {}

    def visit(node: dict, path: tuple[str, ...]) -> None:
        changes = node["slot"] or node["pages"] < TEMPLATE_PAGES
        if node["chars"] and 2 * node["linked"] <= node["chars"]:
            name = "/".join(path)
            found[name] = found.get(name, 0) + changes * -(-node["chars"] // node["pages"])
        for part in node["parts"]:
            visit(part, (*path, part["name"]))

    visit(wrapper, ())
    return found


def main_group(lengths: dict[tuple[str, ...], int]) -> set[tuple[str, ...]]:
    """Paths in the smallest group with most of the text."""
    total, root = sum(lengths.values()), ()
    while True:
        inner: dict[tuple, int] = {}
        for path, length in lengths.items():
            if path[: len(root)] == root and len(path) > len(root):
                inner[path[: len(root) + 1]] = inner.get(path[: len(root) + 1], 0) + length
        best = max(inner, key=inner.get, default=None)
        if best is None or best[-1].partition(".")[0] in HEADINGS | {"p", "li"} or inner[best] < 0.7 * total:
            return {p for p in lengths if p[: len(root)] == root}
        root = best


def article_slots(own: dict[tuple[str, ...], int], usual: dict[str, int]) -> set[tuple[str, ...]]:
    """Which of a page's paths hold its article.

    ``own`` has the length of the page's text at each path, ``usual`` what the
    host's pages have there.  A host may have several templates, so only groups
    that the page itself has are compared.  Asides are told by their names and
    never by how much text they hold, as comments and sidebars can outgrow a short
    article.  Only a name around all of the page's text tells nothing.

    Within an article or main element all but the asides is taken, and notices that
    never change.  Without one, it is the smallest group with most of the text, by
    the usual lengths and by the page's own.
    """
    tags = {path: [name.partition(".")[0] for name in path] for path in own}
    around = len(os.path.commonprefix([path[:-1] for path in own if ASIDE_TAGS.isdisjoint(tags[path])]))

    def in_aside(path: tuple[str, ...], start: int = 0) -> bool:
        for i, name in enumerate(path[start:], start):
            heads_article = tags[path][i] == "header" and not {"article", "main"}.isdisjoint(tags[path][:i])
            tells = i >= around or tags[path][i] in ASIDE_TAGS or has_word(name, COMMENT_WORDS)
            if is_aside(name) and tells and not heads_article:
                return True
        return False

    def headed_article(path: tuple[str, ...]) -> bool:
        """Whether the path is in an article with the page's main heading, though
        in a group that is named like an aside."""
        start = next((i for i, tag in enumerate(tags[path]) if tag in ("article", "main")), None)
        return (
            start is not None and not in_aside(path, start) and ASIDE_TAGS.isdisjoint(tags[path][:start])
            and not any(has_word(name, COMMENT_WORDS) for name in path[:start])
            and any(other[: start + 1] == path[: start + 1] and "h1" in tags[other] for other in own)
        )

    changing = {path: usual["/".join(path)] for path in own if usual.get("/".join(path))} or own
    found = [path for path in own if not in_aside(path)]
    marked = {path for path in found if any(map(is_main, path))} or {path for path in own if headed_article(path)}
    if marked:
        fixed = {p for p in marked if usual.get("/".join(p)) == 0 and HEADINGS.isdisjoint(tags[p])}
        return marked - fixed or marked
    alive = [path for path in found if path in changing] or found
    return main_group({p: own[p] for p in alive}) | main_group({p: changing.get(p, own[p]) for p in alive})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of ``pages`` (host, html), as JSON: (host, wrapper).

    Each task aligns the pages that it reads, so a large host reaches the last
    step as one wrapper per task.
    """

    def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                found = page_wrapper(text_blocks(page))
                if host in known:
                    align(known[host], found)
                else:
                    known[host] = found
        yield pd.DataFrame({"host": list(known), "wrapper": [json.dumps(w) for w in known.values()]}, dtype="object")

    def by_host(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, *rest = sorted(rows["wrapper"])
        wrapper = json.loads(first)
        for other in rest:
            align(wrapper, json.loads(other))
        return pd.DataFrame({"host": [key[0]], "wrapper": [json.dumps(wrapper)]})

    schema = "host string, wrapper string"
    return pages.mapInPandas(by_task, schema).groupBy("host").applyInPandas(by_host, schema)


@functools.lru_cache(64)
def read_lengths(usual: str) -> dict[str, int]:
    return json.loads(usual)


def article_text(page: str | None, usual: str) -> tuple[str, int]:
    """The page's article, a line for each block, and the length of it all.
    ``usual`` has the host's usual lengths as JSON."""
    blocks, own = text_blocks(page), {}
    for path, text, _ in blocks:
        own[path] = own.get(path, 0) + len(text)
    wanted = article_slots(own, read_lengths(usual))
    text = "\n".join(text for path, text, _ in blocks if path in wanted)
    return text, len(text)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Null and empty pages give an empty text; pages without a host in their url
    form a group of their own.  Repeated rows each give their row.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    wrappers = infer_wrappers(pages.select(host.alias("host"), F.coalesce("html", F.lit("")).alias("html")))
    usual = computed(
        wrappers, "wrapper", "usual string", lambda wrapper: (json.dumps(usual_lengths(json.loads(wrapper))),)
    )
    named = spread(pages.select("page_id", "url", "html")).withColumn("host", host)
    return computed(
        join_dimension(named, usual, ["host"], "left").select(
            "page_id", "url", F.struct("html", "usual").alias("page")
        ),
        "page", "text string, n_chars long", lambda page: article_text(page["html"], page["usual"]),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_articles(read_table(spark, folder, "pages"))
