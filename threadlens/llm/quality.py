"""Quality classifier: a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import FIT_PARTITIONS, WORD, broadcast_if_small, held_out, kept, sample_by_hash

# A rule is a conjunction of (statistic, True for "at most" and False for "above", threshold).
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text, as doubles; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    words = F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1)).cast("double")

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def occurrences(part: str, within: Column = text) -> Column:
        # Several times faster than a pattern. ``part`` is ASCII, so bytes are characters.
        without = F.replace(within, F.lit(part), F.lit(""))
        return (F.octet_length(within) - F.octet_length(without)) / F.lit(float(len(part)))

    return {
        "characters": F.char_length(text).cast("double"),
        "word_length": length / words,
        "symbol_share": count(r"[^\p{L}\p{N}\s.,;:!?'\"()-]") / length,
        "capital_share": count(r"\p{Lu}") / length,
        "digit_share": count("[0-9]") / length,
        "shout_share": occurrences("!!", F.replace(text, F.lit("?"), F.lit("!"))) / words,
        "bar_share": occurrences(" | ") / words,
        "stop_share": count(r"[.!?](?=\s|$)") / words,
        "repeat_share": count(r"(?<!\S)(\S++)(?=\s++\1(?!\S))") / words,
        "line_share": occurrences("\n") / words,
    }


@dataclass
class RuleEnsemble:
    """Rules with their logistic weights. Rules that the lasso set to zero are left out."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, text: Column) -> Column:
        """Probability that ``text`` has label 1, as one Spark expression."""

        def weigh(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total = total + F.when(holds(rule, stats), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        # The array holds the statistics, so that each is computed once and not in every rule.
        return F.transform(F.array(F.struct(*[v.alias(k) for k, v in statistics(text).items()])), weigh)[0]


def holds(rule: Rule, stats: Column) -> Column:
    """``rule`` as a condition on a struct of statistics."""
    out = F.lit(True)
    for name, at_most, threshold in rule:
        out = out & (stats[name] <= threshold if at_most else stats[name] > threshold)
    return out


def tree_rules(forest, names: list[str]) -> list[Rule]:
    """Every path from a root to an inner node or leaf of the forest's trees, without repeats."""
    found: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if node.numDescendants():
            split = node.split()
            name, threshold = names[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, True, threshold)))
            walk(node.rightChild(), (*path, (name, False, threshold)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return list(found)


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, trees: int = 12, depth: int = 3, lasso: float = 0.002
) -> RuleEnsemble:
    """Fit the ensemble to the ``quality`` labels of documents that are not held out.

    Learns from about ``max_rows`` whole texts of each label, chosen by hash.
    A random forest over the statistics proposes rules; a logistic regression
    with an L1 penalty, in which each rule is one 0/1 column, weighs them. With
    one label only, the score is that label everywhere (1 without labels, so
    that nothing is rejected).
    """
    marked = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    marked = kept(sample_by_hash(marked.filter(~held_out(F.col("doc_id"))), "doc_id", "label", max_rows))
    named = statistics(F.col("text"))
    sample = docs.select("doc_id", "text").join(broadcast_if_small(marked), "doc_id").select(
        F.struct(*[v.alias(k) for k, v in named.items()]).alias("stats"), F.col("label").cast("double").alias("label")
    )
    # Both fits take hundreds of passes over these few short rows: FIT_PARTITIONS keep the passes short.
    sample = kept(sample.repartition(FIT_PARTITIONS))
    rate, least, most = sample.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if rate is None or least == most:
        return RuleEnsemble(-20.0 if most == 0 else 20.0, [])
    vectors = VectorAssembler(inputCols=list(named), outputCol="features").transform(sample.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = tree_rules(forest, list(named))
    if not rules:
        return RuleEnsemble(20.0 if rate >= 0.5 else -20.0, [])
    columns = [holds(rule, F.col("stats")).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)]
    hits = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(
        sample.select("label", *columns)
    )
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60).fit(hits)
    weights = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w]
    return RuleEnsemble(float(fitted.intercept), weights)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 10_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (1: good) and ``predicted`` (1 from ``threshold``)."""
    ensemble = train_quality_rules(docs, labels, max_rows)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), ensemble.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 10_000) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, columns unchanged."""
    return docs.filter(train_quality_rules(docs, labels, max_rows).score(F.col("text")) >= threshold)
