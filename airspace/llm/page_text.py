"""Main text of web pages, told from what the pages of a site have in common."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm.storage import small
from airspace.sources.tables import read_table

_HIDDEN = "script|style|noscript|template|textarea|select|iframe|object|svg|math|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BLANK = re.compile(r"\s+")

#: Elements inside a line of text; all others start a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article, whatever their text.
ASIDE = set("aside button dialog footer head menu nav".split())
#: Words in a class, id or role that hint at an element beside the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe widget widgets".split()
)
#: An open element that a new one of the set ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

#: Share of a branch's importance that its texts have; its layout has the rest.
CONTENT = 0.9
#: Branches below this importance are dropped.
LEAST = 0.3
#: Different pages a branch must be seen on before it is judged.
MIN_PAGES = 5


def _label(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """An element's name in the style tree, and whether it hints that it stands beside the article."""
    names = " ".join("".join(m) for m in _NAMED.findall(attributes)).lower()
    words = set(re.split(r"[^a-z]+", names))
    if in_article:
        words.discard("header")  # the article's own
    named = tag in ("form", "fieldset") or (tag == "header" and not in_article) or bool(words & ASIDE_NAMES)
    return f"{tag}.{re.sub(r'[0-9]+', '', names)}" if names else tag, named and tag not in ("html", "body")


def _weights(parts: list[list[int]]) -> list[float]:
    """How far each named part may hold the article, from 0 to 1; the page itself is part 0.

    ``parts`` has the part around each one, the characters in it but in no
    part inside it, and whether it has a main heading.  A part with such a
    heading counts fully.  Else only the largest part of its surroundings
    counts, and the less the more text stands beside it there.
    """
    whole, largest, headed = [p[1] for p in parts], [0] * len(parts), [p[2] for p in parts]
    for i in range(len(parts) - 1, 0, -1):
        around = parts[i][0]
        whole[around] += whole[i]
        largest[around] = max(largest[around], whole[i])
        headed[around] |= headed[i]
    weights = [1.0]
    for i, (around, _, _) in enumerate(parts[1:], 1):
        weight = float(headed[i])
        if not weight and whole[i] and whole[i] == largest[around]:
            weight = max(0.0, 1 - parts[around][1] / whole[i]) ** 2
        weights.append(min(weights[around], weight))
    return weights


def parse(page: str | None) -> tuple[list[tuple[str, str, float]], dict[str, list[str]]]:
    """Text blocks outside ``ASIDE``, as (branch, text, weight), and each branch's child elements.

    The weight is below 1 in elements named like side parts.  A branch is the path of block elements from the root.  Unclosed and
    stray tags are taken as browsers do in the usual cases.
    """
    blocks: list[tuple[str, str, int]] = []
    parts = [[0, 0, 0]]
    layout: dict[str, list[str]] = {}
    stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]  # tag, path, beside, in article, part
    text: list[str] = []

    def flush() -> None:
        line = _BLANK.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line and not stack[-1][2]:
            tag, path, _, _, part = stack[-1]
            blocks.append((path, line, part))
            parts[part][1] += len(line)
            parts[part][2] |= tag == "h1"

    for part in _MARKUP.finditer(page or ""):
        tag = (part[3] or "").lower()
        if not tag:
            if part[0][0] != "<" or part[0] == "<":
                text.append(part[0])
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if part[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p" or tag in _ENDED_BY.get(stack[-1][0], ()):
            stack.pop()
        _, path, beside, in_article, inside = stack[-1]
        label, named = _label(tag, part[4], in_article)
        if not beside:
            layout.setdefault(path, []).append(label)
        if tag not in _VOID:
            beside = beside or tag in ASIDE
            if named and not beside:
                parts.append([inside, 0, 0])
                inside = len(parts) - 1
            stack.append((tag, f"{path}/{label}", beside, in_article or tag in ("article", "main"), inside))
    flush()
    weights = _weights(parts)
    return [(path, line, weights[part]) for path, line, part in blocks], layout


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _site(url: str) -> Column:
    return F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows at each branch of its site's tree: texts, and the layout around them."""
    for batch in batches:
        rows = []
        for at, page in enumerate(batch.column("html")):
            blocks, layout = parse(page.as_py())
            whole = _number("\n".join(text for _, text, weight in blocks if weight >= LEAST))
            heaviest: dict[str, float] = {}
            for path, _, weight in blocks:
                heaviest[path] = max(weight, heaviest.get(path, 0.0))
            rows += {(at, _number(path), True, _number(text), whole, heaviest[path]) for path, text, _ in blocks}
            for path, weight in heaviest.items():
                around = path.rpartition("/")[0]
                rows.append((at, _number(path), False, _number(" ".join(layout.get(around, ()))), whole, weight))
        at, *columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("site").take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int64()),
             pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
             pa.array(columns[4], pa.float32())],
            ["site", "branch", "is_text", "shown", "page", "weight"],
        )


def judged_branches(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Per ``site``: ``dropped`` branches of its style tree, and ``held`` ones that only their names speak against.

    The pages of a host are laid over each other by their paths of block
    elements.  A branch's importance is the entropy of the texts found there
    and of the layout around them, each from 0 (always the same) to 1 (always
    different), times the mean weight that ``parse`` gives it.  Pages with equal
    text count once.  Hosts without such branches have no row.
    """
    rows = pages.select(_site(url).alias("site"), F.col(page).alias("html")).where("site <> ''")
    seen = rows.mapInArrow(_features, "site string, branch long, is_text boolean, shown long, page long, weight float")
    counts = seen.distinct().groupBy("site", "branch", "is_text", "shown").agg(F.count(F.lit(1)).alias("count"), F.sum("weight").alias("weight"))
    total = F.sum("count")
    spread = F.log(total) - F.sum(F.col("count") * F.log("count")) / total
    nodes = counts.groupBy("site", "branch", "is_text").agg(
        F.when(total > 1, spread / F.log(total)).otherwise(1.0).alias("entropy"), total.alias("pages"),
        (F.sum("weight") / total).alias("weight"),
    )
    share = F.when(F.col("is_text"), CONTENT).otherwise(1 - CONTENT)
    by_layout = F.when(~F.col("is_text"), F.struct("pages", "weight"))
    judged = nodes.groupBy("site", "branch").agg(
        F.sum(F.col("entropy") * share).alias("importance"), F.max(by_layout).alias("seen")
    )
    low = F.col("importance") * F.col("seen.weight") < LEAST
    told = judged.where((F.col("seen.pages") >= MIN_PAGES) & (low | (F.col("seen.weight") < 1)))
    return told.groupBy("site").agg(
        F.collect_list(F.when(low, F.col("branch"))).alias("dropped"), F.collect_list(F.when(~low, F.col("branch"))).alias("held")
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for page, dropped, held in zip(*(batch.column(c) for c in ("html", "dropped", "held")), strict=True):
            kept = dict.fromkeys(dropped.as_py() or (), False) | dict.fromkeys(held.as_py() or (), True)
            blocks, _ = parse(page.as_py())
            found.append("\n".join(text for path, text, weight in blocks if kept.get(_number(path), weight >= LEAST)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("url"), pa.array(found, pa.string())], ["key", "url", "text"]
        )


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page, one line per block.

    Elements that never hold the article are left out, and so are branches
    that ``judged_branches`` drops on the page's host.  Names like "sidebar" only
    lower a branch's importance, so a wrapper of the article stays.  Character
    references are decoded and white space in a block becomes one space.  A
    null or empty page gives an empty text; a page whose address names no host
    is judged by its markup alone.
    """
    low = small(judged_branches(pages, url, page)).withColumnRenamed("site", "_site")
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("html"), _site(url).alias("site")
    )
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.join(low, F.col("site") == F.col("_site"), "left").select("key", "url", "html", "dropped", "held")
    return found.mapInArrow(_texts, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every stored web page, without menus, adverts and other site furniture."""
    return extract_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
