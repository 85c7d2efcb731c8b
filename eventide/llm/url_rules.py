"""URL filters that follow redirects and canonical links.

A block or allow list decides urls directly.  Urls that redirect to each other
or name each other as canonical are aliases: connected components over those
links carry a block to every alias that no rule decides, unless a rule allows
one of the aliases.

Edge cases: a null url, or one without ``://``, has an empty host and path, no
aliases, and is allowed; repeated urls and ids are judged row by row; other
columns of the input are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.session import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]

CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def address(host: Column, path: Column) -> Column:
    """A page's address without index page, extension or end slash; other hosts, www. too, need a link to join it."""
    return F.concat(host, F.regexp_replace(path, r"(?:/index)?(?:\.html?)?/*$", ""))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, path, to_host, to_path) for every canonical link and redirect that a page declares."""
    tagged = pages.where(F.col(html).rlike(r"(?i)canonical|http-equiv")).select(
        F.col(url).alias("url"), F.explode(F.array(
            F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
            F.regexp_extract(F.regexp_extract(html, REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
        )).alias("target")).where("target != ''")
    host, path = host_and_path(F.col("url"))
    to = F.col("target")
    full = (F.when(to.contains("://"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to))
            .when(to.startswith("/"), F.concat(F.lit("http://"), host, to))
            .otherwise(F.concat(F.lit("http://"), host, F.regexp_replace(path, r"[^/]*$", ""), to)))
    to_host, to_path = host_and_path(full)
    return tagged.select(host.alias("host"), path.alias("path"), to_host.alias("to_host"),
                         to_path.alias("to_path")).where("host != '' and to_host != ''")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each (host, path) that has one; ``rules`` has verdict and rule."""
    parts = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.concat_ws(".", F.slice(parts, i, F.size(parts))))
    listed = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("rule_host"),
                          F.expr("substring(rule, instr(rule, '/'))").alias("rule_path"))
    return (addresses.select("host", "path", F.explode(ends).alias("rule_host"))
            .join(listed, "rule_host").where(F.expr("startswith(path, rule_path)"))
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("hit"))
            .select("host", "path", "hit.*"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id",
               url: str = "url", html: str = "html") -> DataFrame:
    """The verdict on each page: its longest rule's, else its aliases', else allow."""
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    listed = pages.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules])))
    links = alias_links(pages, url, html)
    known = (rows.select("host", "path").union(links.select("to_host", "to_path"))
             .where("host != ''").distinct())
    node = address(F.col("host"), F.col("path"))
    groups = connected_components(links.select(
        node.alias("a"), address(F.col("to_host"), F.col("to_path")).alias("b")))
    judged = (known.join(match_rules(known, listed), ["host", "path"], "left").withColumn("node", node)
              .join(groups, "node", "left").withColumn("aliases", F.coalesce("component", "node")))
    shared = judged.where("rule is not null").groupBy("aliases").agg(
        F.min("verdict").alias("alias_verdict"))  # 'allow' sorts before 'block'
    decided = judged.join(shared, "aliases", "left").select(
        "host", "path", "rule", F.coalesce("verdict", "alias_verdict").alias("verdict"), "aliases")
    return rows.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"), "aliases")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The filter's verdict on every crawled page."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")), RULES)
