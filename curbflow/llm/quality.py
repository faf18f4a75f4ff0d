"""Document quality scoring using hierarchical empirical Bayes.

A classifier scores each document's text, and the other documents on its site provide the prior. A host's label rate
has a Beta prior centred on the corpus rate, and a path's rate has one centred on its host's rate. The strength of
each prior is estimated from the variance between hosts, and between paths within a host. Sites with few documents
are therefore shrunk towards the parent level, while large sites are dominated by their own data. The path's
posterior then replaces the classifier's base rate via Bayes' rule.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName, as_column
from curbflow.llm.classifier import extract_features, fit_classifiers
from curbflow.llm.frames import stored
from curbflow.llm.tasks import annotate, share
from curbflow.operators.joins import LookupTable

# Lower and upper bounds on prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9
_EPSILON = 1e-6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    targets: Sequence[str] = ("quality",),
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``doc_id`` and three probabilities per target for each row of ``docs``. For the target ``quality``:

    - ``quality_by_text``: from the classifier alone, applied to the full ``text``;
    - ``quality_by_site``: from the other documents of its ``host`` and ``path`` alone;
    - ``quality_score``: both combined.

    ``labels`` has ``doc_id`` and a column of 0, 1 or null per target. The classifier is trained on a sample of up to
    ``max_examples`` labels. Site rates cover all documents, using the predicted probability where a label is missing.

    Null text is treated as empty. A null host falls back to the corpus rate; a null path is treated as its own path.
    Labels with a null id are ignored, and multiple labels for one id are averaged. Without labels every probability
    is 0.5. Duplicate rows get the same result, other columns are ignored, and empty input produces empty output.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*(F.avg(F.col(name).cast("double")) for name in targets)).alias(
            "labels"
        )
    )
    doc_labels = stored(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    classifiers = fit_classifiers(docs, doc_labels, targets, max_examples)
    classifiers_bc = share(docs.sparkSession, classifiers)

    def classify(texts: pa.Array) -> list[list[np.ndarray]]:
        features = extract_features(texts)
        return [
            list(
                np.column_stack(
                    [
                        classifier.logits(*features)
                        for classifier in classifiers_bc.value
                    ]
                )
            )
        ]

    host, path = as_column(host), as_column(path)
    site_keys = F.when(host.isNotNull(), F.xxhash64(host)).alias("host"), F.xxhash64(
        host, path.isNull(), path
    ).alias("path")
    scored = annotate(
        docs.select("doc_id", "text", *site_keys),
        classify,
        "logits ARRAY<DOUBLE>",
        "text",
    ).drop("text")
    outcomes = F.zip_with(
        "logits",
        F.coalesce("labels", F.array()),
        lambda logit, label: F.coalesce(label, _sigmoid(logit)),
    )
    scored = stored(
        scored.join(doc_labels, "doc_id", "left")
        .withColumn("outcomes", outcomes)
        .drop("labels")
    )

    columns = []
    with_totals, rates = _compute_site_posteriors(scored, len(targets))
    for index, (name, classifier, rate) in enumerate(zip(targets, classifiers, rates)):
        logit, base_rate = F.col("logits")[index], classifier.words.base_rate
        combined_logit = (
            logit - math.log(base_rate / (1 - base_rate)) + F.log(rate / (1 - rate))
        )
        columns += [
            _sigmoid(combined_logit).alias(f"{name}_score"),
            _sigmoid(logit).alias(f"{name}_by_text"),
        ]
        columns.append(rate.alias(f"{name}_by_site"))
    return with_totals.select("doc_id", *columns)


def estimate_prior_strength(
    ss_between: float, dof: int, effective_size: float, mean: float
) -> float:
    """Estimate the strength of a Beta prior, as an equivalent number of documents, by the method of moments.

    ``ss_between`` is the between-group sum of squares about the parent means. Sampling noise alone contributes the
    degrees of freedom (``dof``) times the variance of one label; each unit of true between-group variance adds
    ``effective_size``.
    """
    variance = mean * (1 - mean)
    excess = ss_between - dof * variance
    if dof < 1 or excess <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(variance * effective_size / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _compute_site_posteriors(
    scored: DataFrame, n_targets: int
) -> tuple[DataFrame, list[Column]]:
    """Return the rows joined to their site totals, and the leave-one-out posterior path rate for each target."""

    def sum_per_target(level: str, col_name: str) -> Column:
        return F.array(
            *(F.sum(F.col(col_name)[index]) for index in range(n_targets))
        ).alias(f"{level}_sums")

    def square_terms(level: str) -> Column:
        return F.transform(
            f"{level}_sums", lambda total: total * total / F.col(f"{level}_size")
        )

    by_path = scored.where(F.isnotnull("host")).groupBy("host", "path")
    path_stats = stored(
        by_path.agg(F.count("*").alias("path_size"), sum_per_target("path", "outcomes"))
    )
    by_host = path_stats.withColumn("squares", square_terms("path")).groupBy("host")
    path_aggs = F.count("*").alias("paths"), (
        F.sum(F.pow("path_size", 2)) / F.sum("path_size")
    ).alias("crowding")
    host_size = F.sum("path_size").alias("host_size")
    host_stats = stored(
        by_host.agg(
            host_size,
            sum_per_target("host", "path_sums"),
            sum_per_target("path_square", "squares"),
            *path_aggs,
        )
    )
    variance_stats = host_stats.withColumn("squares", square_terms("host")).agg(
        F.count("*").alias("hosts"),
        F.sum("paths").alias("paths"),
        F.sum("host_size").alias("size"),
        (F.sum(F.pow("host_size", 2)) / F.sum("host_size")).alias("host_crowding"),
        F.sum("crowding").alias("path_crowding"),
        sum_per_target("all", "host_sums"),
        sum_per_target("host_square", "squares"),
        sum_per_target("path_square", "path_square_sums"),
    )
    variance_stats, (n_docs, corpus_sums) = (
        variance_stats.first(),
        scored.agg(F.count("*"), sum_per_target("corpus", "outcomes")).first(),
    )

    rates = []
    for index in range(n_targets):
        rate = F.lit(((corpus_sums[index] or 0) + 1) / (n_docs + 2))
        outcome = F.col("outcomes")[index]
        for level, strength in zip(
            ("host", "path"), _estimate_site_prior_strengths(variance_stats, index)
        ):
            posterior = (F.col(f"{level}_sums")[index] - outcome + strength * rate) / (
                F.col(f"{level}_size") - 1 + strength
            )
            rate = F.coalesce(posterior, rate)
        rates.append(F.least(F.greatest(rate, F.lit(_EPSILON)), F.lit(1 - _EPSILON)))
    site_stats = path_stats.join(
        host_stats.select("host", "host_size", "host_sums"), "host"
    )
    return LookupTable(site_stats, ["host", "path"]).joined_to(scored, "left"), rates


def _estimate_site_prior_strengths(
    stats: Row, target_index: int
) -> tuple[float, float]:
    """Return the host-level and path-level prior strengths for one target."""
    if not stats.hosts:
        return _STRONGEST_PRIOR, _STRONGEST_PRIOR
    mean = stats.all_sums[target_index] / stats.size
    ss_hosts = stats.host_square_sums[target_index]
    ss_paths = stats.path_square_sums[target_index]
    return (
        estimate_prior_strength(
            ss_hosts - stats.size * mean**2,
            stats.hosts - 1,
            stats.size - stats.host_crowding,
            mean,
        ),
        estimate_prior_strength(
            ss_paths - ss_hosts,
            stats.paths - stats.hosts,
            stats.size - stats.path_crowding,
            mean,
        ),
    )
