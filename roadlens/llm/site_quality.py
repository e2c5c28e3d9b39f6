"""Document quality from text evidence and the record of its site and path.

A logistic classifier over text measurements gives each document's evidence. The
mean evidence of the other documents of a path, shrunk toward that of its site,
which is shrunk toward the global mean, is the document's prior. How strongly
each level shrinks is estimated from how much its groups differ (empirical Bayes),
so sparse sites stay near the global mean.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.rules import measures
from roadlens.llm.tables import written

#: Evidence over the measurements of a text; shares, so that length matters little.
EVIDENCE = {
    "symbols": "least(n_symbols / greatest(n_words, 1), 3)",
    "marks": "least(n_marks / greatest(n_words, 1), 3)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "variety": "n_distinct / greatest(n_words, 1)",
    "word_length": "least(word_chars / greatest(n_words, 1), 30)",
    "length": "ln(1 + n_words)",
}


def fit_evidence(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression by Newton's method."""
    if not len(rows):
        return np.zeros(len(EVIDENCE)), 0.0
    centre, spread = rows.mean(0), rows.std(0) + 1e-6
    x = np.column_stack(((rows - centre) / spread, np.ones(len(rows))))
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * rows.shape[1] + [1e-3])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - chance) - penalty @ weights
        weights += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, slope)
    return weights[:-1] / spread, float(weights[-1] - (weights[:-1] / spread) @ centre)


def _strength(groups: DataFrame, mean: Column, spread: float) -> float:
    """Prior strength, in documents, from the variance between groups beyond chance.

    ``groups`` has ``n`` and ``total`` evidence; ``mean`` is what they shrink toward.
    """
    row = groups.agg(F.sum(F.col("n") * (F.col("total") / F.col("n") - mean) ** 2).alias("between"),
                     F.count("*").alias("groups"), F.sum("n").alias("n")).first()
    if not row.n:
        return 1.0
    between = max((row.between - row.groups * spread) / row.n, spread * 1e-4, 1e-9)
    return max(spread / between, 1.0)


def _log_odds(chance: Column) -> Column:
    held = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(held / (1 - held))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", path_col: str = "lang", least: float = 0.5,
                  sample: int = 50_000, carried: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``evidence``, ``site_prior``, ``path_prior``, ``score``, ``kept`` and the ``carried`` columns per row.

    ``labels`` has ``id_col`` and ``quality`` (0, 1; others are left out); up to
    ``sample`` labelled rows, the first by a hash of the id, fit the evidence. All rows count in the
    priors. ``score`` is the chance that a document is good, and ``kept`` says
    whether it is ``least`` or more. Null sites and paths are groups of their own.
    Null and empty texts have the evidence of a text of no words. Without labels every row scores 0.5.
    With ``carried`` columns the texts are measured a second time, so that no copy of these columns is written.
    """
    measured = (
        docs.select(F.col(id_col).alias("id"), *carried, F.col(site_col).alias("site"), F.col(path_col).alias("path"),
                    measures(F.col(text_col).cast("binary")).alias("_m"))
        .select("id", *carried, "site", "path", "_m.*")
        .select("id", *carried, "site", "path", *[F.expr(e).cast("double").alias(k) for k, e in EVIDENCE.items()]))
    table = written(measured.drop(*carried), "site_quality")
    known = (table.join(labels.select(F.col(id_col).alias("id"), "quality"), "id")
             .filter("quality in (0, 1)").orderBy(F.xxhash64("id")).limit(sample)
             .select("quality", *EVIDENCE).toPandas())
    weights, bias = fit_evidence(known[list(EVIDENCE)].to_numpy(float), known["quality"].to_numpy(float))
    total = sum((F.col(k) * float(w) for k, w in zip(EVIDENCE, weights)), F.lit(bias))
    evidence = (1 / (1 + F.exp(-total))).alias("evidence")
    scored = table.select("site", "path", evidence)

    paths = written(scored.groupBy("site", "path").agg(
        F.count("*").alias("n"), F.sum("evidence").alias("total"),
        F.sum(F.col("evidence") ** 2).alias("squares")), "site_quality")
    sites = paths.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("total").alias("site_total"))
    whole = paths.agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                      F.sum("squares").alias("squares")).first()
    mean = whole.total / whole.n if whole.n else 0.5
    spread = max(whole.squares / whole.n - mean ** 2, 1e-9) if whole.n else 1.0
    grouped = written(paths.alias("p").join(sites.alias("s"), F.col("p.site").eqNullSafe(F.col("s.site")))
                      .select("p.*", "s.site_n", "s.site_total"), "site_quality")
    by_site = _strength(sites.select(F.col("site_n").alias("n"), F.col("site_total").alias("total")),
                        F.lit(mean), spread)
    by_path = _strength(grouped, F.col("site_total") / F.col("site_n"), spread)

    every = (measured if carried else table).select("id", *carried, "site", "path", evidence)
    joined = (every.alias("d").join(grouped.alias("g"), F.col("d.site").eqNullSafe(F.col("g.site"))
                                     & F.col("d.path").eqNullSafe(F.col("g.path")))
              .select("d.id", *[f"d.{c}" for c in carried], "d.evidence", "g.n", "g.total", "g.site_n", "g.site_total"))
    site_prior = ((F.col("site_total") - F.col("evidence") + by_site * mean)
                  / (F.col("site_n") - 1 + by_site))
    path_prior = ((F.col("total") - F.col("evidence") + by_path * F.col("site_prior"))
                  / (F.col("n") - 1 + by_path))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("path_prior")) - _log_odds(F.lit(mean))
    return (joined.withColumn("site_prior", site_prior).withColumn("path_prior", path_prior)
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(id_col), "evidence", "site_prior", "path_prior", "score",
                    (F.col("score") >= least).alias("kept"), *carried))
