"""Classifiers that impute missing labels. Both are fitted from counts in a single pass over the data.

Rows whose id is divisible by ``holdout`` are excluded from training and scored along with the
unlabelled rows, so accuracy can be measured from every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from quarterbook.functions.text import contains_keyword
from quarterbook.operators.facts import filter_keyed_rows
from quarterbook.operators.joins import lookup_join
from quarterbook.storage import materialize, stash

# Pseudo-count, in lines, given to the parent account's estimate: enough to outweigh one mislabelled line.
PARENT_WEIGHT = 1.5


def predict_entity_category(
    entities: DataFrame, ledger: DataFrame, holdout: int = 5
) -> DataFrame:
    """Predict operator categories from expense descriptions with a nearest-centroid classifier.

    An operator's feature vector holds the square root of each word's relative frequency in its
    descriptions. Vectors have unit norm, so large and small operators have equal weight. The
    prediction is the category whose centroid has the highest cosine similarity; an operator that
    shares no words with any centroid falls back to the most frequent category.
    """
    word_counts = stash(_count_description_words(ledger))
    operators = materialize(
        word_counts.groupBy("entity_id")
        .agg(expr("sum(n) AS n_words"))
        .join(entities.select("entity_id", "category"), "entity_id")
        .selectExpr(
            "*", f"category IS NOT NULL AND entity_id % {holdout:d} != 0 AS is_training"
        )
    )
    features = lookup_join(word_counts, operators, ["entity_id"]).selectExpr(
        "*", "sqrt(n / n_words) AS weight"
    )
    nearest_centroids = (
        lookup_join(
            features.filter("NOT is_training"),
            _compute_category_centroids(features.filter("is_training")),
            ["word"],
        )
        .groupBy("entity_id", "guess")
        .agg(expr("round(sum(weight * pull), 9) AS cosine"))
        .groupBy("entity_id")
        .agg(expr("max(struct(cosine, guess)).guess AS guess"))
    )
    category_counts = operators.filter("is_training").groupBy("category").count()
    most_frequent_category = category_counts.selectExpr(
        "max(struct(count, category)).category"
    ).scalar()
    return (
        operators.filter("NOT is_training")
        .join(nearest_centroids, "entity_id", "left")
        .select(
            "entity_id",
            "category",
            coalesce("guess", most_frequent_category).alias("predicted_category"),
        )
    )


def classify_claims_lines(lines: DataFrame, holdout: int = 5) -> DataFrame:
    """Predict whether a line is a claims expense from its account code.

    The claims rate is estimated by hierarchical smoothing over the chart of accounts: from all lines,
    through successively longer code prefixes, to the full code. Each level uses its parent's estimate
    as a prior, so an unseen code inherits the estimate of its nearest ancestor.
    """
    code = expr("coalesce(cd_conta_contabil, '') || '$' AS code")
    labelled = materialize(
        lines.select(
            "line_id", code, contains_keyword("descricao").alias("is_claims")
        ).distinct()
    )
    is_training = expr(f"is_claims IS NOT NULL AND line_id % {holdout:d} != 0")
    training_lines = labelled.filter(is_training)
    scoring_lines = labelled.filter(~is_training)
    code_counts = training_lines.groupBy("code").agg(
        expr("count(*) AS n"), expr("count_if(is_claims) AS hits")
    )
    prefix_counts = (
        _explode_code_prefixes(code_counts)
        .groupBy("prefix")
        .agg(expr("sum(n) AS n"), expr("sum(hits) AS hits"))
    )
    # A longer prefix matches either fewer lines or exactly the same lines; collect_set deduplicates the latter.
    claims_rate_sql = f"""
        aggregate(sort_array(collect_set(struct(n, hits)), false), 0.5D,
                  (parent, level) -> (level.hits + parent * {PARENT_WEIGHT}D) / (level.n + {PARENT_WEIGHT}D))"""
    claims_rates = (
        lookup_join(
            _explode_code_prefixes(scoring_lines.select("code").distinct()),
            prefix_counts,
            ["prefix"],
        )
        .groupBy("code")
        .agg(expr(f"{claims_rate_sql} AS share"))
    )
    prediction_sql = "coalesce(share > 0.5, false) AS predicted_claims"
    return lookup_join(scoring_lines, claims_rates, ["code"], "left").selectExpr(
        "line_id", "is_claims", prediction_sql
    )


def _count_description_words(ledger: DataFrame) -> DataFrame:
    """Count description words per operator. An operator with no words keeps one row with a null word."""
    description_counts = (
        filter_keyed_rows(ledger).groupBy("entity_id", "description").count()
    )
    words = regexp_extract_all(lower("description"), lit(r"[\p{L}\p{M}]+"), 0)
    exploded_words = description_counts.select(
        "entity_id", "count", explode_outer(words).alias("word")
    )
    return exploded_words.groupBy("entity_id", "word").agg(expr("sum(count) AS n"))


def _compute_category_centroids(features: DataFrame) -> DataFrame:
    """Compute L2-normalised centroids, with the category in ``guess`` and each word's weight in ``pull``."""
    weight_sums = materialize(
        features.groupBy("category", "word").agg(expr("sum(weight) AS mass"))
    )
    norms = weight_sums.groupBy("category").agg(
        expr("sqrt(sum(mass * mass)) AS length")
    )
    return lookup_join(weight_sums, norms, ["category"]).selectExpr(
        "word", "category AS guess", "mass / length AS pull"
    )


def _explode_code_prefixes(codes: DataFrame) -> DataFrame:
    """Explode each code into all its prefixes. The ``$`` terminator distinguishes the full code from its descendants."""
    depths = codes.selectExpr("*", "explode(sequence(0, length(code))) AS depth")
    return depths.selectExpr("*", "left(code, depth) AS prefix")
