"""Main text of web pages, found by the template that the pages of one host share.

A page is read as tokens: its elements, each by its path from the document down,
and its blocks of text. Tokens that occur equally often on the same pages of a
host form an equivalence class. The class of tokens found once on every page is
the host's template: it tells which element holds the article and which texts in
it never change. What is left in that element's slots is the page's own text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import broadcast_if_small, kept

MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)
    |<(?P<raw>script|style|title|textarea|iframe|xmp|noembed|noframes)(?![a-z0-9:-])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</(?P=raw)[^>]*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[a-z/!?][^>]*>""",
    re.S | re.I | re.X,
)
NAMING = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that start a new block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag ends these open elements, if no element of the second kind lies between.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
# Elements, and words in the class, id or role of any element, that mark what is not the article.
ASIDE_ELEMENTS = set("aside button datalist dialog footer form head menu nav noscript object search select svg template".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Elements that hold an article by their meaning, the most telling first, and others that can hold one.
TELLING, HOLDERS = ["article", "main"], {"section", "div", "td", "body", "html"}
# A text that never changes belongs to the template if at least so many pages hold it.
LEAST_PAGES = 10
TOKEN = "path:string,text:long,times:int,size:long"


def text_key(text: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def label(name: str, attributes: str) -> tuple[str, set[str]]:
    """An element's part of a path, and the words that name it. Digits are left out: they often number the page."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMING.finditer(attributes)} if "=" in attributes else {}
    words = set(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(named.values())).lower()))
    own = "".join(f"{mark}{re.sub('[0-9]+', '', named[k].split()[0])}" for k, mark in (("id", "#"), ("class", ".")) if named.get(k, "").split())
    return name + own.replace("|", ""), words


def blocks_of(page: str) -> Iterator[tuple[str, str | None]]:
    """``(path, None)`` for every element and ``(path, text)`` for every block of text that may belong to an article."""
    # Open elements: name, path, and why their text is left out ("" if it isn't).
    stack = [("", "", "")]
    parts: list[str] = []
    block, at = "", 0

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield block, text

    def close(names: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    for m in [*MARKUP.finditer(page), None]:
        if not stack[-1][2] and (m.start() if m else len(page)) > at:
            if not parts:
                block = next(path for name, path, _ in reversed(stack) if name in BLOCKS or not name)
            parts.append(page[at : m.start() if m else len(page)])
        at = m.end() if m else at
        name = m["name"].lower() if m and m["name"] else ""
        if m is None or name in BLOCKS:
            yield from flush()
        elif name == "br":
            parts.append(" ")
        if not name:
            continue
        if m["end"]:
            close({name}, {"article", "body"} if name not in ("article", "body", "html") else set())
            continue
        if name in BLOCKS:
            close({"p"}, {"table", "td", "th", "button", "object"})
        if name in ENDED_BY:
            close(*ENDED_BY[name])
        own, words = label(name, m["attributes"])
        _, above, why = stack[-1]
        path = f"{above}|{own}"
        if name in TELLING and why == "form":
            why = ""  # Some pages are one large form.
        if not why and (name in ASIDE_ELEMENTS or words & ASIDE_WORDS or (name == "header" and "|article" not in above and "|main" not in above)):
            why = name if name not in ("html", "body", "article", "main") or words & {"comment", "reply"} else ""
        yield path, None
        if name not in VOID and not m["attributes"].endswith("/"):
            stack.append((name, path, why))


def tokens_of(page: str) -> list[tuple[str, int | None, int, int]]:
    """A page's distinct tokens with their occurrences and, for elements, the length of the text within."""
    elements: dict[str, list[int]] = {"": [1, 0]}
    texts: dict[tuple[str, int], list[int]] = {}
    for path, text in blocks_of(page):
        if text is None:
            elements.setdefault(path, [0, 0])[0] += 1
            continue
        found = texts.setdefault((path, text_key(text)), [0, 0])
        found[0] += 1
        found[1] += len(text)
        while True:
            elements.setdefault(path, [0, 0])[1] += len(text)
            if not path:
                break
            path = path.rpartition("|")[0]
    return [(p, None, *v) for p, v in elements.items()] + [(p, k, *v) for (p, k), v in texts.items()]


def holder_rank(path: str) -> tuple[int, int] | None:
    """How telling an element is as the article's: the outermost ``article``, then ``main``, then the innermost of the others."""
    steps = path.split("|")
    name = re.split("[#.]", steps[-1])[0]
    if name in TELLING:
        return len(TELLING) - TELLING.index(name), -len(steps)
    return (0, len(steps)) if name in HOLDERS else None


def own_holder(tokens: list[tuple[str, int | None, int, int]]) -> str:
    """The element that holds the article of a page seen alone: it occurs once and has half of the text or more."""
    whole = tokens[0][3]
    fit = [(holder_rank(p), p) for p, key, times, size in tokens if key is None and times == 1 and 2 * size >= whole and holder_rank(p)]
    return max(fit)[1] if fit else ""


def main_text(page: str, holder: str | None, fixed: list[int]) -> str:
    """The blocks within ``holder``, or within the page's own if it has no such element, without the ``fixed`` texts."""
    found = list(blocks_of(page))
    if holder is None or all(path != holder for path, text in found if text is None):
        holder, fixed = own_holder(tokens_of(page)), []
    within, fixed_keys = f"{holder}|", set(fixed)
    texts = (text for path, text in found if text is not None and (path == holder or path.startswith(within)))
    return "\n".join(t for t in texts if not fixed_keys or text_key(t) not in fixed_keys)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, port included; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, holder, fixed)``: the element that holds the article on a host's pages, and the texts in it that never change.

    Tokens are counted per host before they meet, so a host with most of the
    pages is no burden. Two sums of hashes stand for a token's occurrence vector.
    """

    @F.arrow_udf(f"array<struct<{TOKEN}>>")
    def tokens(texts: pa.Array) -> pa.Array:
        kinds = pa.struct({"path": pa.string(), "text": pa.int64(), "times": pa.int32(), "size": pa.int64()})
        return pa.array([tokens_of(t.as_py() or "") for t in texts], pa.list_(kinds))

    @F.arrow_udf("struct<kind:int,depth:int>")
    def ranked(paths: pa.Array) -> pa.Array:
        ranks = [holder_rank(p) for p in paths.to_pylist()]
        return pa.array([r and {"kind": r[0], "depth": r[1]} for r in ranks], pa.struct({"kind": pa.int32(), "depth": pa.int32()}))

    row = F.xxhash64("url", "html")
    rows = pages.select(host_of(F.col("url")).alias("host"), row.alias("page"), F.explode(tokens("html")).alias("t")).select("host", "page", "t.*")
    seen = F.xxhash64("page", "times")
    counted = rows.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.max("times").alias("most"), F.sum("size").alias("size"),
        F.struct(F.sum(F.shiftrightunsigned(seen, 32)), F.sum(seen.bitwiseAND(0xFFFFFFFF))).alias("vector"),
    )
    counted = kept(counted.filter(F.col("text").isNull() | ((F.col("pages") >= LEAST_PAGES) & (F.col("most") == 1))))
    elements = counted.filter("text IS NULL")
    whole = elements.filter("path = ''").select("host", F.col("pages").alias("all_pages"), F.col("size").alias("all_text"))
    holders = (
        elements.filter("most = 1").join(whole, "host")
        .filter((2 * F.col("pages") >= F.col("all_pages")) & (2 * F.col("size") >= F.col("all_text")))
        .withColumn("rank", ranked("path")).filter("rank IS NOT NULL")
        .groupBy("host").agg(F.max(F.struct("rank", "path", "vector", "size")).alias("best"))
        .select("host", F.col("best.path").alias("holder"), F.col("best.vector").alias("vector"), F.col("best.size").alias("held"))
    )
    # Texts in the holder's own class stand on every page that has it. Where they are most of the text, the pages are copies.
    fixed = (
        counted.filter("text IS NOT NULL").join(holders, ["host", "vector"])
        .filter(F.col("path").startswith(F.col("holder")))
        .groupBy("host").agg(F.collect_set("text").alias("fixed"), F.sum("size").alias("size"), F.first("held").alias("held"))
        .filter(2 * F.col("size") < F.col("held")).select("host", "fixed")
    )
    return holders.select("host", "holder").join(fixed, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages(page_id, url, html)``: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Blocks of text come in page order, one a line, with character references
    decoded and white space made single spaces. Menus, headers, footers,
    adverts, forms, comments and the like are left out, by their element or by the words that
    name them. A null or empty page has an empty text. Pages without a URL form
    a host of their own; a page unlike its host's others is judged alone.
    """

    @F.arrow_udf("string")
    def text(texts: pa.Array, holders: pa.Array, fixed: pa.Array) -> pa.Array:
        rows = zip(texts, holders.to_pylist(), fixed.to_pylist())
        return pa.array([main_text(t.as_py() or "", holder, keys or []) for t, holder, keys in rows], pa.string())

    templates = broadcast_if_small(kept(host_templates(pages)))
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(templates, "host", "left")
    out = rows.select("page_id", "url", text("html", "holder", "fixed").alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
