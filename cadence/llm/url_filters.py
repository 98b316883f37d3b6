"""URL filters: a list of rules, and association rules mined from labelled pages.

A page that the list covers gets the verdict of its longest rule. For all
others, frequent combinations of URL parts (host labels, path words, query
keys) that go with poor pages decide. Mined rules are found through an index
from URL part to rule.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import cut_lineage, read_table

ALLOW, BLOCK = "allow", "block"
POOR = "poor page"

# A mined rule holds for this share of all labelled pages, and for this number of them.
LEAST_SUPPORT = 0.002
LEAST_PAGES = 20

# Of the labelled pages with the rule's parts, this share is poor.
LEAST_CONFIDENCE = 0.6


@dataclass(frozen=True)
class UrlRule:
    """Covers a host with its subdomains, where the path starts with the rule's. Written host and path together."""

    host: str
    path: str
    verdict: str


URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host in lower-case ASCII letters, and path; both are empty without a `://`."""
    column = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    part = lambda i: F.regexp_extract(column, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def url_parts(url: str) -> Column:
    """Distinct words of a URL by which pages can be told apart; numbers are left out."""
    host, path = host_and_path(url)
    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x)),
        F.transform(F.split(path, r"[/.]+"), lambda x: F.concat(F.lit("path "), x)),
        F.transform(query, lambda x: F.concat(F.lit("query "), x)),
    )
    return F.array_distinct(F.filter(parts, lambda x: x.rlike(r"^\w+ .*\D") & ~x.rlike(r"^\w+ \d*$")))


def mine_rules(labelled: DataFrame, url_column: str = "url", poor_column: str = "poor") -> DataFrame:
    """Combinations of URL parts that mark poor pages: (rule, parts, confidence, support).

    FP-growth finds the frequent combinations. Too few labelled pages give no
    rules. Null URLs and labels are left out.
    """
    known = labelled.where(F.col(url_column).isNotNull() & F.col(poor_column).isNotNull())
    marked = F.when(F.col(poor_column), F.array(F.lit(POOR))).otherwise(F.array().cast("array<string>"))
    items = cut_lineage(known.select(F.concat(url_parts(url_column), marked).alias("items")))
    pages = items.count()
    support = max(LEAST_SUPPORT, LEAST_PAGES / max(1, pages))
    if support > 1:
        return labelled.sparkSession.createDataFrame([], "rule string, parts array<string>, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(items)
    return (
        mined.associationRules.where(F.col("consequent") == F.array(F.lit(POOR)))
        .where("lift > 1")
        .select(F.sort_array("antecedent").alias("parts"), "confidence", "support")
        .select(F.array_join("parts", ", ").alias("rule"), "*")
    )


def matched_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Every distinct URL with all parts of a rule, and the most confident of its rules: (url, mined_rule)."""
    index = rules.select("rule", "confidence", F.size("parts").alias("n_parts"), F.explode("parts").alias("part"))
    parts = urls.select(F.col(url_column).alias("url")).distinct().select("url", F.explode(url_parts("url")).alias("part"))
    return (
        parts.join(index, "part")
        .groupBy("url", "rule", "confidence", "n_parts")
        .count()
        .where("count = n_parts")
        .groupBy("url")
        .agg(F.max_by("rule", F.struct("confidence", "rule")).alias("mined_rule"))
    )


def judge_urls(
    pages: DataFrame, mined: DataFrame, rules: tuple[UrlRule, ...] = URL_RULES, url_column: str = "url"
) -> DataFrame:
    """Adds host, path, `rule` (of the list, or null), `mined_rule` (or null) and `verdict` to every page.

    A page that no rule covers is allowed, and so is one without a URL.
    Columns of these names are replaced.
    """
    host, path = host_and_path(url_column)
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        covers = F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path)
        rule = F.when(covers, r.host + r.path).otherwise(rule)
        verdict = F.when(covers, r.verdict).otherwise(verdict)
    judged = pages.drop("host", "path", "rule", "mined_rule", "verdict").select(
        "*", host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict")
    )
    open_urls = judged.where(F.col("rule").isNull() & F.col(url_column).isNotNull())
    found = matched_urls(open_urls, mined, url_column).withColumnRenamed("url", "_url")
    joined = judged.join(found, F.col(url_column) == F.col("_url"), "left").drop("_url")
    mined_verdict = F.when(F.col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    return joined.withColumn(
        "mined_rule", F.when(F.col("rule").isNull(), F.col("mined_rule"))
    ).withColumn("verdict", F.coalesce("verdict", mined_verdict))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page. The first number in a page's path is the id of the document it shows."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").distinct()
    shown = F.regexp_extract(host_and_path("url")[1], r"/(\d{1,18})(?!\w)", 1)
    shown = F.when(shown != "", shown).try_cast("bigint")
    labelled = pages.withColumn("doc_id", shown).join(labels, "doc_id").withColumn("poor", F.col("quality") == 0)
    return judge_urls(pages, mine_rules(labelled)).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )
