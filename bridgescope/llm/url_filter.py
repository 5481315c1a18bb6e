"""Judge URLs by listed rules and, where none fits, by the record of their path template.

Each host has a tree of path segments.  Segments that hold many URLs or a fair share of their branch
stay; the others, such as ids and titles, become one wildcard.  Sibling branches that are mostly
labelled are merged when their share of blocked URLs does not differ from their parent's.  A template
is blocked when it has enough labelled URLs of its own and most of them are, also after smoothing
towards its host and all hosts.  Without such evidence it is allowed.  All of it is made of DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgescope.llm.tables import keep

Rule = tuple[str, str]  # verdict (allow or block) and host/path, such as ("block", "example.com/en/")

DEPTH = 4  # segments of a template; what lies deeper is one tail
MIN_SHARE = 0.05  # of the URLs below a node that a literal segment holds, unless it has ENOUGH
ENOUGH = 5  # URLs that make a branch whatever its share, and labelled ones that a verdict needs
Z = 1.96  # standard errors by which a branch must differ from its parent to stand alone
PRIOR = 4.0  # labelled URLs that the parent's share weighs as much as

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, a hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits the host or a parent domain and the path."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for outcome, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(outcome)).otherwise(verdict)
    return rule, verdict


def path_templates(urls: DataFrame) -> DataFrame:
    """Give rows (host, path, blocked: 1, 0 or null) their ``template``, segment by segment."""
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    rows = urls.withColumns({"template": F.col("host"), "_segments": segments})
    for depth in range(DEPTH):
        rows = keep(rows.withColumn("_segment", F.get("_segments", F.lit(depth))))
        sums = [F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"),
                F.sum("bad").alias("all_bad")]
        nodes = rows.dropna(subset=["_segment"]).groupBy("template", "_segment").agg(
            F.count("*").alias("n"), F.count("blocked").alias("labelled"),
            F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
        nodes = nodes.join(nodes.groupBy("template").agg(*sums), "template")
        many = F.least(MIN_SHARE * F.col("all_n"), F.lit(ENOUGH))
        nodes = nodes.filter((F.col("n") > 1) & (F.col("n") >= many))
        # Smoothed by one URL of each kind, so that a share of 0 or 1 leaves room for chance.
        share = (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)
        apart = F.abs(F.col("bad") - share * F.col("labelled"))
        differs = apart > Z * F.sqrt(F.col("labelled") * share * (1 - share))
        # A branch of which little is known must not inherit the verdict of its siblings.
        known = (F.col("labelled") >= ENOUGH) & (2 * F.col("labelled") > F.col("n"))
        names = nodes.select("template", "_segment", F.when(known & ~differs, "{similar}")
                             .otherwise(F.col("_segment")).alias("_name"))
        tail = F.coalesce("_name", F.when(F.col("_segment").isNotNull(), F.lit("*")))
        rows = rows.join(names, ["template", "_segment"], "left").withColumn(
            "template", F.concat_ws("/", "template", tail)).drop("_name")
    deeper = F.when(F.size("_segments") > DEPTH, F.lit("**"))
    return rows.withColumn("template", F.concat_ws("/", "template", deeper)).drop("_segments", "_segment")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per page: host, path, the rule that fits, the verdict, the template and its smoothed purity.

    The verdicts of the rules are the labels of the templates.  Where no rule fits, a page is allowed
    unless its template has ENOUGH labelled URLs that are mostly blocked.  A null URL, or one without ``://``,
    has an empty host and path and is judged like a host of its own.  Repeated ids give a row each.
    Other columns are ignored.
    """
    parts = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    labelled = parts.withColumns({"rule": rule, "_listed": verdict})
    blocked = (F.col("_listed") == "block").cast("int")
    rows = keep(path_templates(labelled.withColumn("blocked", blocked)))

    counts = rows.groupBy("host", "template").agg(
        F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    smooth = lambda bad, n, prior: (bad + PRIOR * prior) / (n + PRIOR)
    everywhere = counts.agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("n")).first()
    overall = (everywhere.bad or 0) / max(everywhere.n or 0, 1)
    hosts = counts.groupBy("host").agg(
        smooth(F.sum("bad"), F.sum("labelled"), F.lit(overall)).alias("_host_purity"))
    proven = (F.col("labelled") >= ENOUGH) & (2 * F.col("bad") > F.col("labelled"))
    purity = counts.join(hosts, "host").select(
        "template", proven.alias("_proven"),
        smooth(F.col("bad"), F.col("labelled"), F.col("_host_purity")).alias("blocked_share"))
    judged = F.when(F.col("_proven") & (F.col("blocked_share") > 0.5), "block").otherwise("allow")
    return rows.join(purity, "template").select(
        id_col, "host", "path", "rule", F.coalesce("_listed", judged).alias("verdict"), "template",
        "blocked_share")
