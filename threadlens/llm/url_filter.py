"""URL filter: a rule list, and gradient-boosted trees on lexical features where no rule applies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import FIT_PARTITIONS, ascii_lower, kept, sample_by_hash

ALLOW, BLOCK = "allow", "block"
FEATURES = [
    "url_length", "host_length", "host_labels", "depth", "digit_share", "hyphens", "entropy", "parameters",
    "has_fragment", "suffix_rate",
]
# Rows of average URLs that each suffix's blocked share is smoothed with.
PRIOR_ROWS = 10.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The host's last label."""
    return F.substring_index(host, ".", -1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null.

    ``rules`` holds ``(verdict, host and path)``. A rule fits its host and all
    subdomains, if the path starts with the rule's path.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))

    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        found = F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Every feature that needs nothing but the URL, as doubles. Null counts as an empty URL."""
    url = F.coalesce(url, F.lit(""))
    length = F.char_length(url)

    def share(char: Column) -> Column:
        return (length - F.char_length(F.replace(url, char, F.lit("")))) / length

    shares = F.transform(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), share)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    made = {
        "url_length": length,
        "host_length": F.char_length(host),
        "host_labels": F.regexp_count(host, F.lit("[^.]+")),
        "depth": F.regexp_count(path, F.lit("/[^/]+")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^&#]+")),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"),
    }
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in made.items()}


@dataclass
class UrlFilter:
    """Fitted trees, the blocked share of each host suffix seen in training, and the share overall.

    ``trees`` is None if their training rows had one verdict only; the share
    overall then decides for all (``allow`` without any rows).
    """

    trees: object | None
    suffix_rates: DataFrame
    overall: float

    def features(self, urls: DataFrame) -> DataFrame:
        """``urls(row, url, host, path)`` with a vector column ``features``."""
        rated = urls.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
        # At most one row for each training URL, of which there is a bounded number.
        rated = rated.join(F.broadcast(self.suffix_rates), suffix_of(F.col("host")) == F.col("suffix"), "left")
        rated = rated.withColumn("suffix_rate", F.coalesce("rate", F.lit(self.overall)))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``score``, the probability that a URL is to be blocked."""
        if self.trees is None:
            return urls.withColumn("score", F.lit(self.overall))
        judged = self.trees.transform(self.features(urls))
        return judged.select(*urls.columns, vector_to_array("probability")[1].alias("score"))


def train_url_filter(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 4) -> UrlFilter:
    """Fit to ``labelled(url, blocked)``: about ``max_rows`` distinct URLs of each verdict, chosen by hash.

    One half gives the suffixes' blocked shares, the other half the trees, so no
    tree learns from a share that its own row went into.
    """
    distinct = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max("blocked").alias("blocked"))
    # Each tree takes several passes over the sample, whose size is bounded: a few partitions keep those short.
    sample = kept(sample_by_hash(distinct, "url", "blocked", max_rows).repartition(FIT_PARTITIONS))
    sample = sample.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label"))
    for_rates = F.xxhash64(F.col("url"), F.lit("rates")) % 2 == 0
    own = F.when(~for_rates, F.col("label"))
    overall, least, most = sample.agg(F.avg("label"), F.min(own), F.max(own)).first()
    overall = overall or 0.0
    rates = kept(
        sample.filter(for_rates).groupBy(suffix_of(F.col("host")).alias("suffix"))
        .agg(((F.sum("label") + PRIOR_ROWS * overall) / (F.count("*") + PRIOR_ROWS)).alias("rate"))
    )
    fitted = UrlFilter(None, rates, overall)
    if least != most:
        fitted.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, checkpointInterval=-1).fit(fitted.features(sample.filter(~for_rates)))
    return fitted


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], max_rows: int = 20_000) -> DataFrame:
    """Judge every row of ``pages(page_id, url)``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    The longest fitting rule decides. URLs without one are judged by trees
    trained on the URLs that rules decide, and blocked from a ``score`` of 0.5.
    A null URL has an empty host and path and is judged like any other.
    """
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = urls.filter("hit IS NOT NULL").select("url", (F.col("hit.verdict") == BLOCK).alias("blocked"))
    scored = train_url_filter(labelled, max_rows).score(urls)
    own = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", own).alias("verdict"), "score"
    )
