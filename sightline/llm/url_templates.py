"""Judge page addresses by rules and, where none fits, by their path template.

Each host's paths form a tree of segments.  Varying parts become wildcards: a
run of digits always, and a whole segment when it is a rare one among many or
when its labelled pages are blocked about as often as its siblings'.  What is left of a
path is its template.  A template is rejected when the smoothed share of
blocked pages among its labelled ones is high.  Labels can come from what the
pages say: a page that holds lines of judged documents is labelled like them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """Holds for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
LEAST_PAGES = 20
#: With so many branches or more, the rare ones are values of something that varies.
MANY_BRANCHES = 20
#: Deviations by which a branch's blocked share must differ from its siblings' to stay apart.
APART = 3.0
SMOOTHING = 10.0
REJECTED_SHARE = 0.8
#: Shorter lines, and lines of more documents, don't tell where a text is from.
LINE_CHARS, LINE_DOCUMENTS = 20, 5
_INLINE = r"(?i)</?(?:a|abbr|b|code|em|i|mark|q|s|small|span|strong|sub|sup|u)(?:\s[^>]*)?>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: tuple[Rule, ...], value) -> Column:
    """The longest fitting rule's value, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = F.when(fits, value(rule)).otherwise(out)
    return out


def path_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template`` to rows of host, shape (path with digits starred), n, labelled and blocked.

    Each round decides on one more segment, until every path is used up or is
    the only one left in its branch.
    """
    left = shapes.withColumns({"rest": F.filter(F.split("shape", "/"), lambda s: s != ""), "template": F.lit("")})
    node, counts, ready = ["host", "template"], ("n", "labelled", "blocked"), []
    while True:
        ways = left.groupBy(*node).agg((F.min("rest") == F.max("rest")).alias("one_way"))
        left = stored(left.join(ways, node), "templates")
        over = F.col("one_way") | (F.size("rest") == 0)
        ready.append(left.where(over).withColumn("template", F.concat_ws("/", "template", "rest")).drop("rest", "one_way"))
        left = left.where(~over).drop("one_way")
        if left.isEmpty():
            break
        left = left.withColumn("part", F.get("rest", F.lit(0)))
        branches = left.groupBy(*node, "part").agg(*(F.sum(c).alias(c) for c in counts))
        nodes = branches.groupBy(*node).agg(*(F.sum(c).alias(f"all_{c}") for c in counts), F.count("*").alias("width"))
        others, pooled = F.expr("all_labelled - labelled"), F.try_divide("all_blocked", "all_labelled")
        gap = F.abs(F.try_divide("blocked", "labelled") - F.try_divide(F.expr("all_blocked - blocked"), others))
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "labelled") + F.try_divide(F.lit(1), others)))
        # Without labels on both sides nothing shows the branches to be alike.
        alike = F.coalesce(gap <= APART * error, F.lit(False)) & (F.col("all_n") > F.col("n"))
        literal = (branches.join(nodes, node).where(((F.col("n") >= LEAST_PAGES) | (F.col("width") < MANY_BRANCHES)) & ~alike)
                   .select(*node, "part", F.lit(True).alias("literal")))
        left = (left.join(literal, [*node, "part"], "left")
                .withColumns({"template": F.concat("template", F.lit("/"), F.when(F.col("literal"), F.col("part")).otherwise("*")),
                              "rest": F.expr("slice(rest, 2, size(rest))")}).drop("literal", "part"))
    return reduce(DataFrame.unionByName, ready)


def _line_digests(text: Column) -> Column:
    """Digests of the different lines of a text."""
    lines = F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: F.length(line) >= LINE_CHARS)
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def _page_text(html: Column) -> Column:
    """The text of a page, a line per block."""
    text = F.regexp_replace(F.regexp_replace(html, _INLINE, ""), "<[^>]*>", "\n")
    for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    return text


def content_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Label pages by the judged documents whose lines they hold: content (digest of the html) and blocked.

    A document is bad when its quality is 0 or it is toxic; a page is blocked
    when most of what it shares with judged documents is from bad ones.
    """
    bad = labels.groupBy("doc_id").agg(F.max(F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)).cast("int")).alias("bad"))
    # Digests take a fraction of the texts' place in the shuffle.
    said = docs.select("doc_id", _line_digests(F.col("text")).alias("lines"))
    lines = (said.join(bad, "doc_id").select("bad", F.explode("lines").alias("line"))
             .groupBy("line").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).where(F.col("n") <= LINE_DOCUMENTS))
    held = pages.select(F.xxhash64("html").alias("content"), F.explode(_line_digests(_page_text(F.col("html")))).alias("line"))
    return held.join(lines, "line").groupBy("content").agg((2 * F.sum("bad") > F.sum("n")).alias("blocked"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict, template and blocked_share.

    The longest fitting rule decides.  All other pages are blocked when the
    smoothed blocked share of their host's template reaches
    ``REJECTED_SHARE``; a template with few labels stays near the share of all
    labelled pages.  The labels are those of ``labelled`` (see
    ``content_labels``); without it, pages that a rule decides are labelled.  A
    null url has an empty host and path.  Repeated rows count as pages of
    their own; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    label = F.lit(None).cast("boolean")
    if labelled is not None:
        known = pages.select("page_id", "url", F.xxhash64("html").alias("content"))
        pages, label = known.join(labelled.select("content", "blocked"), "content", "left"), F.col("blocked")
    pages = (pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("label"))
             .withColumns({"rule": _fitting(rules, lambda r: r.host + r.path), "by_rule": _fitting(rules, lambda r: r.verdict),
                           "shape": F.regexp_replace("path", "[0-9]+", "*")}))
    if labelled is None:
        pages = pages.withColumn("label", F.col("by_rule") == "block")
    shapes = stored(pages.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if("label").alias("blocked")), "shapes")
    usual = shapes.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0))).first()[0]
    templates = path_templates(shapes)
    shares = templates.groupBy("host", "template").agg(
        ((F.sum("blocked") + SMOOTHING * usual) / (F.sum("labelled") + SMOOTHING)).alias("blocked_share"))
    known = templates.join(shares, ["host", "template"]).select("host", "shape", "template", "blocked_share")
    verdict = F.coalesce("by_rule", F.when(F.col("blocked_share") >= REJECTED_SHARE, "block").otherwise("allow"))
    return pages.join(known, ["host", "shape"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share")


def page_url_verdicts_report(spark, data_dir: str) -> DataFrame:
    """The verdict on every address of ``pages``, learnt from the labels of ``documents``."""
    pages, docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("pages", "documents", "labels"))
    return judge_urls(pages, labelled=content_labels(pages, docs, labels))
