"""Text quality from a sparse ensemble of rules.

A random forest is grown on statistics of labelled texts. Each path from a
root to a leaf is a rule: a conjunction of comparisons. Logistic regression
with a lasso penalty weighs the rules and drops most of them. The rest becomes
one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.samples import labelled_sample
from linewise.session import checkpointed

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"
SIGNS = "*$#%&@^~=<>{}[]\\_|"
CLAUSE = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text, whatever its length; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    share = lambda signs: 1 - F.length(F.translate(text, signs, "")) / F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    lines = F.split(text, "\n")
    return {
        "capitals": share(CAPITALS),
        "signs": share(SIGNS),
        "exclamations": share("!?"),
        "digits": share("0123456789"),
        "stops": share(".,;:"),
        "word_length": F.length(text) / F.size(words),
        "log_words": F.log1p(F.size(words)),
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        "repeated_words": 1 - F.size(F.array_distinct(words)) / F.size(words),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules. A rule is a set of ``(statistic, "<=" or ">", threshold)``."""

    rules: tuple[tuple[float, frozenset[tuple[str, str, float]]], ...]
    intercept: float

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of good quality as one column expression."""
        terms = [F.when(holds(rule, values), weight).otherwise(0.0) for weight, rule in self.rules]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def holds(rule: frozenset[tuple[str, str, float]], values: dict[str, Column]) -> Column:
    """Whether all comparisons of ``rule`` are true."""
    tests = [values[n] <= at if sign == "<=" else values[n] > at for n, sign, at in sorted(rule)]
    return reduce(Column.__and__, tests)


def paths(tree: str, names: list[str]) -> set[frozenset[tuple[str, str, float]]]:
    """The rules of a decision tree, read from its printed form: every path, also those to inner nodes."""
    rules, path = set(), []
    for line in tree.splitlines():
        clause = CLAUSE.search(line)
        if clause:
            depth = len(line) - len(line.lstrip())
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(clause[2])], clause[3], float(clause[4]))))
            rules.add(frozenset(test for _, test in path))
    return rules


def learn_rules(labelled: DataFrame, max_rows: int = 8000, trees: int = 12, penalty: float = 0.001) -> RuleEnsemble:
    """Learn from ``text`` and ``quality`` (0 or 1) of about ``max_rows`` rows.

    Without rows of both labels the ensemble has no rules and takes every text
    for good.
    """
    rows = labelled_sample(labelled, "quality", max_rows)
    values = statistics(F.col("text"))
    names = list(values)
    rows = rows.select(F.col("quality").cast("double").alias("quality"), *[c.alias(n) for n, c in values.items()])
    rows = checkpointed(rows).coalesce(1)  # a bounded sample, read again by every step of the fits
    if rows.select("quality").distinct().count() < 2:
        return RuleEnsemble((), 4.0)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=3, minInstancesPerNode=5, seed=1)
    grown = forest.fit(assembled)
    rules = sorted(set().union(*(paths(t.toDebugString, names) for t in grown.trees)), key=sorted)
    if not rules:
        return RuleEnsemble((), 4.0)
    tests = [holds(rule, {n: F.col(n) for n in names}).cast("double").alias(f"rule{k}") for k, rule in enumerate(rules)]
    tested = rows.select("quality", *tests)
    tested = VectorAssembler(inputCols=tested.columns[1:], outputCol="features").transform(tested)
    lasso = LogisticRegression(labelCol="quality", regParam=penalty, elasticNetParam=1.0, standardization=False)
    fitted = lasso.fit(tested.select("quality", "features"))
    weighted = [(float(w), rule) for w, rule in zip(fitted.coefficients, rules) if w]
    return RuleEnsemble(tuple(weighted), float(fitted.intercept))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``score`` (or ``out``), the probability from 0 to 1 that a text is good."""
    # Columns of their own, so each statistic is computed once for all rules.
    values = {f"_{name}": value for name, value in statistics(F.col(text)).items()}
    score = ensemble.score({name[1:]: F.col(name) for name in values})
    # Exploded, so a filter on the score is not pushed below it; there, Spark
    # would compute the statistics again for every rule.
    return docs.withColumns(values).withColumn(out, F.explode(F.array(score))).drop(*values)
