"""Quality of documents by a sparse ensemble of rules over simple statistics of their text.

Shallow trees are grown on labelled documents; each path from a root is a rule, a conjunction of
comparisons. A logistic model with an L1 penalty weighs the rules and drops most of them. What is
left compiles into one column expression, so documents are scored inside the query itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.samples import bounded_sample, held_out
from streamtally.plans.tables import table_path
from streamtally.workarea import stored

FIT_ROWS = 20_000
TREES = 20
DEPTH = 3

#: A rule is a list of comparisons (statistic, whether at most, threshold) that all hold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, all 0 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    words = F.regexp_count(text, F.lit(r"\S+"))
    without_small = F.length(F.regexp_replace(text, r"[\p{Ll}\s]+", ""))
    symbols = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    lines = F.split(text, "\n")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    return {
        "chars": chars.cast("double"),
        "word_length": share(chars, words),
        "capital_share": share(without_small - symbols, chars),
        "symbol_share": share(symbols, chars),
        "line_length": share(chars, F.size(lines)),
        "repeated_line_share": 1 - share(F.size(F.array_distinct(lines)), F.size(lines)),
        "distinct_word_share": share(F.size(F.array_distinct(F.split(text, " "))), words + 1),
    }


def tree_rules(model, names: list[str]) -> list[Rule]:
    """Every path of a fitted forest, to its inner nodes as well as its leaves, once."""
    found: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            found[path] = None
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, at = names[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, True, at)))
            walk(node.rightChild(), (*path, (name, False, at)))

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(found)


def holds(rule: Rule) -> Column:
    """1.0 where all comparisons of the rule hold, else 0.0."""
    out = F.lit(True)
    for name, at_most, threshold in rule:
        out = out & (F.col(name) <= threshold if at_most else F.col(name) > threshold)
    return out.cast("double")


def fit_rules(rows: DataFrame, names: list[str], label: str) -> Column:
    """Fit the ensemble on ``rows`` and return the probability of label 1 as a column expression.

    With labels of one kind only the expression is that label.
    """
    rows = rows.withColumn(label, F.col(label).cast("double"))
    kinds = [r[0] for r in rows.select(label).distinct().collect()]
    if len(kinds) < 2:
        return F.lit(kinds[0] if kinds else 0.5)
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(labelCol=label, featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=1)
    rules = tree_rules(forest.fit(vectors), names)
    held = rows.select(label, *[holds(r).alias(f"rule{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[c for c in held.columns if c != label], outputCol="rules").transform(held)
    lasso = LogisticRegression(labelCol=label, featuresCol="rules", elasticNetParam=1.0, regParam=0.001, maxIter=60)
    weights = lasso.fit(held.select(label, "rules"))
    total = F.lit(float(weights.intercept))
    for rule, weight in zip(rules, weights.coefficients.toArray(), strict=True):
        if weight:
            total = total + holds(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def with_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) as ``labels`` (doc_id, quality 0/1) marks quality.

    Returns doc_id, held_out, score (the probability of label 1) and predicted (1 from 0.7 on). The
    ensemble learns from at most ``fit_rows`` labelled documents that are not held out. Null and
    empty texts score by their statistics, which are all 0; repeated rows each get a row.
    """
    statistics = text_statistics(F.col("text"))
    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[c.alias(n) for n, c in statistics.items()]), "statistics")
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    rows = stored(scored.join(F.broadcast(bounded_sample(known, "doc_id", fit_rows)), "doc_id"), "labelled")
    score = fit_rules(rows, list(statistics), "quality")
    return scored.select("doc_id", held_out().alias("held_out"), score.cast("double").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document."""
    return with_quality(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
