"""Document quality by a sparse ensemble of rules over text statistics.

Statistics of every text are plain Spark expressions. A random forest of shallow
trees is fitted on labelled documents, and each path from a tree's root to one of
its nodes is a conjunctive rule ("few distinct words and many symbols"). An L1
penalised logistic regression then weighs the rules and sets most weights to
zero. What is left compiles into one Spark column expression, so scoring runs
inside Spark's generated code and needs no model at run time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import stored
from basketlens.llm.language import fold

TREES = 12
DEPTH = 3
PENALTY = 0.002
# Labelled documents that a model is fitted on at most; more would not change its few rules.
TRAINING_ROWS = 100_000

Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name. NULL counts as empty, and an empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    share = lambda n: F.when(chars > 0, n / chars).otherwise(0.0)
    return {
        "log_chars": F.log1p(chars.cast("double")),
        "letters": share(kept(r"[^\p{L}]+")),
        "capitals": share(kept(r"[^\p{Lu}]+")),
        "digits": share(kept(r"[^0-9]+")),
        "blanks": share(kept(r"\S+")),
        "lines": share(kept(r"[^\n]+")),
        "marks": share(kept(r"[^.,;:!?]+")),
        "symbols": share(kept(r"[\p{L}\p{N}\s.,;:!?]+")),
    }


def word_statistics(text: Column) -> dict[str, Column]:
    """Statistics over a text's words; zeros for a text without any."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda w: w != "")
    n = F.size(words)
    return {"distinct_words": F.when(n > 0, F.size(F.array_distinct(words)) / n).otherwise(0.0)}


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, "<=" or ">", bound) conditions with its weight."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def column(self) -> Column:
        out = F.lit(True)
        for name, sign, bound in self.conditions:
            out = out & (F.col(name) <= bound if sign == "<=" else F.col(name) > bound)
        return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept; ``score`` is the logistic of their sum."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        total = F.lit(float(self.intercept))
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def tree_rules(text: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The conditions of every path in a forest, from Spark's text form of its trees."""
    rules: set[tuple[Condition, ...]] = set()
    path: list[tuple[int, Condition]] = []
    for line in text.splitlines():
        words = line.replace("(", "").replace(")", "").split()
        if words[:1] == ["Tree"]:
            path = []
        elif words[:1] in (["If"], ["Else"]):
            # "If (feature 3 <= 0.25)"; its "Else" says "> 0.25" at the same depth.
            depth = len(line) - len(line.lstrip())
            path = [c for c in path if c[0] < depth]
            path.append((depth, (names[int(words[2])], words[3], float(words[4]))))
            rules.add(tuple(sorted(c for _, c in path)))
    return rules


def fit(labelled: DataFrame, label_col: str = "quality", seed: int = 7) -> RuleModel:
    """Learn rules from statistics columns and a 0/1 label.

    Rows without a label are left out. If fewer than two labels occur, the model
    has no rules and gives the share of label 1, or one half without any rows.
    """
    names = [c for c in labelled.columns if c != label_col]
    rows = labelled.where(F.col(label_col).isNotNull()).withColumn(label_col, F.col(label_col).cast("double"))
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(label_col).alias("good")).first()
    good, n = seen["good"] or 0.0, seen["n"]
    prior = math.log((good + 0.5) / (n - good + 0.5))
    if not 0 < good < n:
        return RuleModel((), prior)
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol=label_col, numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=seed
    ).fit(vectors)
    rules = [Rule(c) for c in sorted(tree_rules(forest.toDebugString, names))]
    if not rules:
        return RuleModel((), prior)
    fires = rows.select(label_col, *[r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    fires = VectorAssembler(inputCols=fires.columns[1:], outputCol="rules").transform(fires).select(label_col, "rules")
    lasso = LogisticRegression(
        featuresCol="rules", labelCol=label_col, elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100
    ).fit(fires)
    weighed = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(tuple(weighed), float(lasso.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out: int = 0,
    folds: int = 5,
    threshold: float = 0.3,
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Labels are learned outside fold ``held_out`` from at most about
    ``training_rows`` documents, chosen by a hash of their ids; ids and labels
    play no part in a score. Repeated rows are scored one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col("text"))
    found = statistics(F.col("text")) | word_statistics(F.col("text"))
    scored = stored(rows.select("doc_id", *[c.cast("double").alias(n) for n, c in found.items()]), "text-statistics")
    out = fold("doc_id", folds) == held_out
    known = labels.select("doc_id", F.col("quality")).where(F.col("quality").isNotNull() & ~out)
    share = min(1.0, training_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(stored(scored.join(known, "doc_id").drop("doc_id"), "labelled-statistics"))
    score = model.score()
    return scored.select("doc_id", out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
