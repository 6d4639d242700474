"""Main text of web pages through wrappers learnt for each host.

Pages of a host come from one template.  Aligning their token streams yields a wrapper, a regular
expression without alternatives: tags that all pages have, optional groups that some lack,
repeated groups, and text slots where the strings differ.  Elements whose text is the same on most
pages belong to the template.  What is left shows which part of the template holds the article,
and that part of every page, without the template's own text, is its main text.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOST_PARTS = 32  # parts of a host that separate tasks unite and extract
MANY_COPIES = 1000  # copies of a page that are dealt to all parts of their host
LEAST_PAGES = 3  # different pages that tell a template's text from an article's
MAX_DEPTH = 40  # elements nested deeper count as part of the one at this depth, except an article
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
                    re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# elements without content, elements whose content is no markup, and elements inside a line
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg".split())
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub "
              "sup time tt u var wbr".split())
# elements that end an open one of the same group
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
              "hr main nav ol pre section table ul".split())
_SCOPE = set("ul ol table div section article body".split())
# parts of an article that never hold all of it
_PARTS = _INLINE | set("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre ul".split())
# what surrounds an article, by element and by the words of class, id or role names
_AROUND = set("nav footer aside form button select dialog menu".split())
_AROUND_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie "
                    "cookies consent footer header masthead menu modal nav navbar navigation newsletter "
                    "notice popup promo related respond share sharing sidebar social sponsored "
                    "subscribe toolbar widget".split())
# names that mark surroundings inside an article, or on a mere part of a text, if nothing is joined to them
_INSIDE_NAMES = set("ad ads advert advertisement comment comments cookies menu navigation newsletter respond "
                    "sidebar sponsored".split())
# surroundings that can hold more text than the article does
_LONG_NAMES = set("comment comments related respond".split())


def elements(html: str) -> Iterator[tuple[str, str]]:
    """Token stream of a page with every element closed: ("<", signature), (">", ""), ("text", ...).

    A signature is the element with its class, id and role names, digits left out.  Contents of
    scripts, styles and the like are passed over.
    """
    open_tags: list[str] = []
    at, end = 0, len(html)

    def close(tags: set[str], scope: set[str]) -> Iterator[tuple[str, str]]:
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth] in tags:
                for _ in range(len(open_tags) - depth):
                    open_tags.pop()
                    yield ">", ""
                return
            if open_tags[depth] in scope:
                return

    while at < end:
        token = _TOKEN.match(html, at)
        at = token.end()
        slash, tag, rest = token.groups()
        if tag is None:
            if not token[0].startswith(("<!", "<?")):
                yield "text", unescape(token[0])
            continue
        tag = tag.lower()
        if slash:
            yield from close({tag}, set())
        elif tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = closing.end() if closing else (at if rest.endswith("/") else end)
        else:
            yield from close(_ENDS.get(tag, {"p"} if tag in _ENDS_P else set()), _SCOPE - {tag})
            names = " ".join(x or y or z for x, y, z in _NAMED.findall(rest)) if rest else ""
            yield "<", " ".join([tag, *re.sub(r"\d+", "", names.lower()).split()])
            if tag in _VOID or rest.endswith("/"):
                yield ">", ""
            else:
                open_tags.append(tag)
    for _ in open_tags:
        yield ">", ""


def surrounds(signature: str, in_article: bool = False) -> bool:
    """Whether an element is menu, notice, advert, form or the like rather than article.

    Outside an article one word of a block's names is enough.  Inside it a name like article-header
    or hljs-comment belongs to the text, and what the template adds there is known by its text.
    """
    tag, *names = signature.split(" ")
    if tag in ("html", "body"):
        return False
    if tag in _AROUND or tag == "header" and not in_article:
        return True
    if in_article or tag in _PARTS - {"ul", "ol"}:
        return tag not in _INLINE and not _INSIDE_NAMES.isdisjoint(names)
    return bool(_words(signature) & _AROUND_NAMES)


def _words(signature: str) -> set[str]:
    return {w for name in signature.split(" ")[1:] for w in re.split(r"[-_]+", name)}


class Group:
    """A node of a wrapper: an element or a text, optional or repeated, with what it contains.

    ``text`` stands for all text in it, and ``pages`` is the number of different pages with it.
    """

    __slots__ = ("kids", "many", "maybe", "pages", "sign", "size", "text")

    def __init__(self, sign, text=None, size=0, many=False, maybe=False, pages=1, kids=()):
        self.pages = pages
        self.sign, self.text, self.size, self.many, self.maybe = sign, text, size, many, maybe
        self.kids = [Group(*k) for k in kids]

    def packed(self) -> list:
        return [self.sign, self.text, self.size, self.many, self.maybe, self.pages,
                [k.packed() for k in self.kids]]

    def add(self, kid: Group) -> None:
        """Append a node; groups of up to four nodes that come twice in a row become repeated."""
        self.kids.append(kid)
        for n in range(1, min(4, len(self.kids) // 2) + 1):
            first, second = self.kids[-2 * n:-n], self.kids[-n:]
            if all(a.sign == b.sign for a, b in zip(first, second)):
                for a, b in zip(first, second):
                    a.join(b, max)
                    a.many = True
                del self.kids[-n:]
                return

    def join(self, other: Group, count: Callable[..., int] = operator.add) -> None:
        """Align with a node of the same signature: text that differs becomes a slot (None).

        ``count`` gives the pages with either node: their sum for nodes of different pages, and the
        larger number for repeats in the same pages.
        """
        self.text = self.text if self.text == other.text else None
        self.size += other.size
        self.pages = count(self.pages, other.pages)
        self.many |= other.many
        self.maybe |= other.maybe
        mine, theirs, self.kids = self.kids, other.kids, []
        for a, b in _aligned(mine, theirs):
            if a and b:
                a.join(b, count)
            else:
                (a or b).maybe = True
            self.add(a or b)


def _aligned(a: list[Group], b: list[Group]) -> Iterator[tuple[Group | None, Group | None]]:
    """Longest common subsequence of two node lists, with the nodes that only one of them has."""
    same = 0
    while same < min(len(a), len(b)) and a[same].sign == b[same].sign:
        yield a[same], b[same]
        same += 1
    a, b = a[same:], b[same:]
    # best[i][j] is the length for a[i:] and b[j:]; a row follows from the one below it at once
    best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    if a and b:
        codes: dict[str, int] = {}
        ours, theirs = (np.array([codes.setdefault(x.sign, len(codes)) for x in some]) for some in (a, b))
        for i in range(len(a) - 1, -1, -1):
            through = np.where(theirs == ours[i], best[i + 1, 1:] + 1, best[i + 1, :-1])
            best[i, :-1] = np.maximum.accumulate(through[::-1])[::-1]
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].sign == b[j].sign:
            yield a[i], b[j]
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1, j] >= best[i, j + 1]:
            yield a[i], None
            i += 1
        else:
            yield None, b[j]
            j += 1


def _mark(texts: list[str]) -> str:
    """What stands for the texts of an element: only whether they are equal matters."""
    text = "\n".join(texts)
    return text if len(text) <= 32 else xxhash.xxh128_hexdigest(text)


def _has_node(tag: str, depth: int) -> bool:
    """Whether an element inside ``depth`` nodes of a wrapper gets its own."""
    return depth < MAX_DEPTH or depth == MAX_DEPTH and tag in ("article", "main")


def page_wrapper(html: str) -> Group:
    """The wrapper of a single page, with its repeated groups folded."""
    stack = [Group("")]
    nodes: list[bool] = []  # whether each open element has its own
    said: list[str] = []
    starts = [0]  # texts before each open element
    for kind, value in elements(html):
        if kind == "<":
            nodes.append(_has_node(value.split(" ")[0], len(stack) - 1))
            if nodes[-1]:
                stack.append(Group(value))
                starts.append(len(said))
        elif kind == ">":
            if nodes.pop():
                done = stack.pop()
                done.text = _mark(said[starts.pop():])
                stack[-1].size += done.size
                stack[-1].add(done)
        elif value.strip():
            said.append(value.strip())
            stack[-1].add(Group("#text", _mark(said[-1:]), len(value)))
            stack[-1].size += len(value)
    stack[0].text = _mark(said)
    return stack[0]


def take_template_texts(wrapper: Group) -> list[str]:
    """Take elements with the template's own text out of a wrapper: path, tab and text of each.

    Such an element has the same text on all pages with it, which are most of the host's.  One that
    is an article or holds most of the text stays whole: there the pages are copies of each other.
    """
    found = []

    def take(node: Group, path: str) -> int:
        taken, kids = 0, []
        for kid in node.kids:
            tag, where, gone = kid.sign.split(" ")[0], f"{path}>{kid.sign}", 0
            if tag == "#text" or tag in _INLINE:
                kids.append(kid)
            elif kid.text is None:
                gone = take(kid, where)
                kids.append(kid)
            elif (kid.text and kid.pages >= LEAST_PAGES and kid.pages * 2 > wrapper.pages
                  and kid.size * 2 <= wrapper.size and not _article_size(kid)):
                found.append(f"{where}\t{kid.text}")
                gone = kid.size
            else:
                kids.append(kid)
            taken += gone
        node.kids = kids
        node.size -= taken
        return taken

    if wrapper.text is None and wrapper.pages >= LEAST_PAGES:
        take(wrapper, "")
    return sorted(set(found))


def _article_size(node: Group) -> int:
    """Length of the text in article and main elements, comments and the like left out."""
    if node.sign.split(" ")[0] in ("article", "main"):
        return 0 if surrounds(node.sign) else node.size
    return sum(map(_article_size, node.kids))


def _prose_size(node: Group) -> int:
    """Length of the text outside comments and the like."""
    if node.sign == "#text":
        return node.size
    if _words(node.sign) & _LONG_NAMES and node.sign.split(" ")[0] not in ("html", "body"):
        return 0
    return sum(map(_prose_size, node.kids))


def holders(wrapper: Group) -> list[str]:
    """Paths of elements named like surroundings that hold most of the article, or of its text.

    A page or column with a class like has-sidebar is one, and so is a form around a whole page.
    """
    found = set()
    pending = [(wrapper, "", _article_size if _article_size(wrapper) else _prose_size, wrapper)]
    while pending:
        node, path, size, whole = pending.pop()
        total = size(whole)
        if not total:
            size, total = (lambda n: n.size), whole.size
        for kid in node.kids:
            where = f"{path}>{kid.sign}"
            if kid.sign.split(" ")[0] in ("article", "main"):
                pending.append((kid, where, _prose_size, kid))
            elif kid.sign != "#text":
                pending.append((kid, where, size, whole))
            if surrounds(kid.sign) and size(kid) * 2 > total:
                found.add(where)
    return sorted(found)


def article_paths(wrapper: Group) -> list[str]:
    """Where a template keeps the article: paths of signatures from the top.

    These are its article elements or main element; without them, the deepest element that holds
    over half the text outside menus, notices and the like.
    """
    held = set(holders(wrapper))

    def around(kid: Group, path: str) -> bool:
        return surrounds(kid.sign) and f"{path}>{kid.sign}" not in held

    found: dict[str, list[str]] = {"article": [], "main": []}
    pending = [(wrapper, "")]
    while pending:
        node, path = pending.pop()
        for kid in node.kids:
            where, tag = f"{path}>{kid.sign}", kid.sign.split(" ")[0]
            if tag in found:
                found[tag].append(where)
            if tag != "article" and not around(kid, path):
                pending.append((kid, where))
    if found["article"] or found["main"]:
        return sorted(set(found["article"] or found["main"]))
    node, path = wrapper, ""
    while True:
        inner = [k for k in node.kids if k.sign != "#text" and not around(k, path)]
        main = max(inner, key=lambda k: k.size, default=None)
        if main is None or main.many or main.sign.split(" ")[0] in _PARTS or main.size * 2 <= sum(
                k.size for k in node.kids if not around(k, path)):
            return [path]
        node, path = main, f"{path}>{main.sign}"


def main_text(html: str | None, paths: tuple[str, ...], held: tuple[str, ...] = (),
              fixed: tuple[str, ...] = ()) -> str:
    """Text of the article at ``paths``; of the whole page, less its surroundings, if none is there.

    Elements at ``held`` are no surroundings, whatever their names.  The template's own texts,
    ``fixed``, are left out unless the article has no other.
    """
    kept: list[str] = []
    rest: list[str] = []
    kept_fixed: list[str] = []
    rest_fixed: list[str] = []
    said: list[str] = []
    fixed_paths = {f.partition("\t")[0] for f in fixed}
    starts: list[tuple[int, int, int]] = []  # texts before each open element that may be fixed
    path, hidden, inside = [""], 0, 0  # depths at which a surrounding or the article began
    open_tags, nodes = [""], [0]  # for each open element: its tag, and the wrapper's nodes down to it
    for kind, value in elements(html or ""):
        if kind == "text":
            if starts and value.strip():
                said.append(value.strip())
            if not hidden:
                (kept if inside else rest).append(value)
            continue
        if kind == "<":
            tag = value.split(" ")[0]
            own = _has_node(tag, nodes[-1])
            open_tags.append(tag)
            nodes.append(nodes[-1] + own)
            path.append(f"{path[-1]}>{value}" if own else path[-1])
            if not inside and not hidden and path[-1] in paths:
                inside = len(path)
            elif not hidden and surrounds(value, bool(inside)) and not (own and path[-1] in held):
                hidden = len(path)
            if path[-1] in fixed_paths:
                starts.append((len(said), len(kept), len(rest)))
        else:
            tag = open_tags.pop()
            nodes.pop()
            if path[-1] in fixed_paths:
                first, in_kept, in_rest = starts.pop()
                if f"{path[-1]}\t{_mark(said[first:])}" in fixed:
                    kept_fixed += kept[in_kept:]
                    rest_fixed += rest[in_rest:]
                    del kept[in_kept:], rest[in_rest:]
            hidden, inside = (0 if x == len(path) else x for x in (hidden, inside))
            path.pop()
        if tag not in _INLINE:
            kept.append(" ")
            rest.append(" ")
    texts = (" ".join("".join(t).split()) for t in (kept, kept_fixed, rest, rest_fixed))
    return next(filter(None, texts), "")


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    Wrappers are built from all different pages of a host, first within each part of the host and
    then across parts, so a host with very many pages is never gathered in one place.  Copies of a
    page meet in one part, or count in only one if they are very many.  Pages without a host share a
    wrapper.  A NULL or empty page has an empty text; every input row gives one output row.
    """
    pages = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/]*//([^/?#:]+)", 1)), F.lit("")).alias("host"),
        F.xxhash64(F.coalesce(html_col, F.lit(""))).alias("code"),
        F.pmod(F.xxhash64(id_col, url_col), F.lit(HOST_PARTS)).cast("int").alias("place"))
    copied = (pages.groupBy("host", "code").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("counted_at"))
              .where(F.col("copies") > MANY_COPIES).drop("copies"))
    pages = pages.join(F.broadcast(copied), ["host", "code"], "left").select(
        "page_id", "url", "html", "host", "code",
        F.when(F.col("counted_at").isNull(), F.pmod("code", F.lit(HOST_PARTS)).cast("int"))
        .otherwise(F.col("place")).alias("part"),
        F.coalesce(F.col("place") == F.col("counted_at"), F.lit(True)).alias("counts"))
    # learning and extraction both take all columns, so they share this shuffle
    pages = pages.repartition("host", "part")

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple[str, int]] = set()
        for frame in frames:
            wrappers: dict[tuple[str, int], Group] = {}
            for host, part, code, html in frame.loc[frame["counts"], ["host", "part", "code", "html"]].itertuples(index=False):
                if (host, code) in seen:
                    continue
                seen.add((host, code))
                page = page_wrapper(html or "")
                if (host, part) in wrappers:
                    wrappers[host, part].join(page)
                else:
                    wrappers[host, part] = page
            yield pd.DataFrame({"host": [host for host, _ in wrappers], "part": [part for _, part in wrappers],
                                "wrapper": [json.dumps(w.packed()) for w in wrappers.values()]})

    def united(parts: pd.DataFrame) -> Group:
        whole, *others = (Group(*json.loads(w)) for w in sorted(parts["wrapper"]))
        for other in others:
            whole.join(other)
        return whole

    def unite_part(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": parts["host"][:1], "wrapper": [json.dumps(united(parts).packed())]})

    def unite(parts: pd.DataFrame) -> pd.DataFrame:
        whole = united(parts)
        fixed = take_template_texts(whole)
        return pd.DataFrame({"host": parts["host"][:1], "paths": [article_paths(whole)],
                             "held": [holders(whole)], "fixed": [fixed]})

    parts = (pages.mapInPandas(learn, "host string, part int, wrapper string")
             .groupBy("host", "part").applyInPandas(unite_part, "host string, wrapper string"))
    paths = parts.groupBy("host").applyInPandas(unite, "host string, paths array<string>, held array<string>, fixed array<string>")

    def extract(batches):
        for batch in batches:
            found = ([tuple(p or ()) for p in batch.column(c).to_pylist()] for c in ("paths", "held", "fixed"))
            text = [main_text(h.as_py(), *p) for h, *p in zip(batch.column("html"), *found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()),
                 pa.array(map(len, text), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    # every part of a host gets its own copy of the wrapper, so a large host is read by many tasks
    paths = paths.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return pages.join(paths, ["host", "part"], "left").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
