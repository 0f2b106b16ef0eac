"""URL filter: hand-written rules first, and a learned judgement where no rule fits.

The learned part is a logistic regression on hashed character trigrams of host and path.
It is trained on a small labelled table of URLs, by steps that each add up the slope over this
table; the weights then become a constant of the query, so judging a URL is one expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import written

#: Weights of the model: one for each group of trigrams.
BUCKETS = 4096
#: Labelled URLs of each verdict that training reads at most.
MOST_EXAMPLES = 1000
STEPS = 25
RATE = 0.5
#: A trigram is worth this much less than what the examples say, so that rare ones count little.
PENALTY = 0.001
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> dict[str, Column]:
    """Host in lower case and path of the URL in column ``url``; both empty without a ``://`` or a URL."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    rest = F.coalesce(rest, F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return {"host": F.translate(host, UPPER, LOWER), "path": F.substring(rest, F.length(host) + 1, F.length(rest))}


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host, followed by the beginning of a path.  It fits the host and all its subdomains.
    Of two rules of one length the one with the longer host counts.
    """
    parts = sorted(((rule, *rule.partition("/")[::2]) for rule in rules), key=lambda r: (-len(r[0]), -len(r[1]), r[0]))
    return F.coalesce(*(F.when(
        ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start)), F.lit(rule))
        for rule, name, start in parts), F.lit(None).cast("string"))


def buckets(host: Column, path: Column) -> Column:
    """Buckets of all trigrams of host and path, each with its own marks at both ends."""
    grams = [F.transform(F.regexp_extract_all(F.concat(F.lit("\x02"), part, F.lit("\x03")), F.lit("(?s)(?=(...))"), F.lit(1)),
                         lambda gram: F.pmod(F.hash(F.lit(kind), gram), F.lit(BUCKETS)))
             for kind, part in enumerate((host, path))]
    return F.array_distinct(F.concat(*grams))


def odds(found: Column, weights: list[float]) -> Column:
    """Log-odds that a URL with these buckets is to be blocked; the last weight is that of every URL."""
    # A string that becomes an array is computed once, where thousands of single values would slow down planning.
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    return F.aggregate(found, F.lit(weights[-1]), lambda total, bucket: total + F.get(table, bucket))


def train(labelled: DataFrame, most: int = MOST_EXAMPLES, steps: int = STEPS) -> list[float]:
    """Weights learned from ``labelled`` (host, path, verdict), at most ``most`` different URLs of each verdict.

    A URL with both verdicts counts as blocked.  Each verdict as a whole weighs the same.  Without
    examples of both verdicts all weights are 0.
    """
    single = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy("host", "path").agg(
        F.max((F.col("verdict") == BLOCK).cast("int")).alias("label"))
    draw = [F.xxhash64("host", "path"), "host", "path"]
    chosen = [single.filter(F.col("label") == label).orderBy(*draw).limit(most) for label in (0, 1)]
    examples = written(chosen[0].unionByName(chosen[1]).coalesce(1).select(
        "label", buckets(F.col("host"), F.col("path")).alias("found")), "labelled-urls")
    counts = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    weights, speed = [0.0] * (BUCKETS + 1), [1e-8] * (BUCKETS + 1)
    if len(counts) < 2:
        return weights
    share = F.when(F.col("label") == 1, 0.5 / counts[1]).otherwise(0.5 / counts[0])
    for _ in range(steps):
        error = share * (F.col("label") - 1 / (1 + F.exp(-odds(F.col("found"), weights))))
        slopes = examples.select(error.alias("error"), F.explode(F.concat("found", F.array(F.lit(BUCKETS)))).alias("bucket"))
        for row in slopes.groupBy("bucket").agg(F.sum("error").alias("slope")).collect():
            b = row["bucket"]
            slope = row["slope"] - PENALTY * weights[b]
            speed[b] += slope ** 2
            weights[b] += RATE * slope / speed[b] ** 0.5
    return weights


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule, verdict and block_odds to ``pages`` (url); columns of these names are replaced.

    ``rules`` gives a verdict, allow or block, for each host and path, like ``example.com/shop/``.  Where
    none fits, the model learned from ``labelled`` (host, path, verdict) decides; it blocks from even
    odds on.  Without a labelled table it learns from those ``pages`` that a rule decides.  A null URL, or
    one without ``://``, has an empty host and path, which no rule fits.
    """
    parts = pages.withColumns(host_and_path("url"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()),
                         F.lit(None).cast("string"))
    if labelled is None:
        labelled = parts.filter("rule is not null").select("host", "path", decided.alias("verdict"))
    block = odds(buckets(F.col("host"), F.col("path")), train(labelled))
    return parts.withColumn("block_odds", F.when(F.col("rule").isNull(), block)).withColumn(
        "verdict", F.coalesce(decided, F.when(F.col("block_odds") >= 0, BLOCK).otherwise(ALLOW)))


#: Sites and sections whose pages are wanted or not.
SITE_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Which pages to keep, by their URLs alone."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "block_odds")
