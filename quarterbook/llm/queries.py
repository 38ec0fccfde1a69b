"""Reports that run each operator, with its production settings, over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quarterbook.llm.corpus import in_fold, with_unique_key, read_table
from quarterbook.llm.jaccard_join import cluster_near_duplicates
from quarterbook.llm.language_id import train_language_identifier
from quarterbook.llm.language_model import score_documents
from quarterbook.llm.license_templates import BASE_PHRASES
from quarterbook.llm.licenses import scan_licenses
from quarterbook.llm.mixing import plan_mixture
from quarterbook.llm.multi_index import approximate_top_k
from quarterbook.llm.packing import pack_documents
from quarterbook.llm.repeats import find_repeats
from quarterbook.llm.top_k import exact_top_k, select_valid_vectors
from quarterbook.llm.toxicity import train_toxicity_model

# Weights are cycled over the sources in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, detected licences, and best match score (0 if none)."""
    scan_results = scan_licenses(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn(
        "base", expr(f"filter(matches, m -> m.template < {len(BASE_PHRASES)})")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hundredth vector's top 10 by integer inner product, with components quantised to 1/1024 steps."""
    vectors = select_valid_vectors(read_table(spark, data_dir, "embeddings"))
    quantised = vectors.withColumn(
        "vector", expr("transform(vector, x -> floor(1024 * x))")
    )
    return exact_top_k(quantised.filter("vec_id % 100 = 0"), quantised, 10)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every twentieth vector's top 20 neighbours from the multi-index. Zero vectors are excluded."""
    vectors = select_valid_vectors(read_table(spark, data_dir, "embeddings")).filter(
        "exists(vector, x -> x != 0)"
    )
    return approximate_top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one third of the documents ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = train_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled (``taken``) from each document for a mixture the size of the corpus."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a trigram model, with one seventh ``held_out`` from training."""
    scores, model = score_documents(
        read_table(spark, data_dir, "documents"), in_fold(2, 7)
    )
    count_cols = ["n_tokens", "n_known", f"{model.n_tokens}L AS train_tokens"]
    perplexity_expr = "pow(10, -score / n_tokens) AS perplexity"
    return scores.selectExpr(
        "doc_id", "held_out", *count_cols, "base_score", "score", perplexity_expr
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with one fifth of the documents ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted_label = expr("int(score >= 0.5) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted_label
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, for five-word shingles and similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte count in duplicate 400-byte substrings, and a digest of the remaining text.

    Fifty short words take fewer than 400 bytes, so ``n_removed_by_words`` gives the number of bytes that
    deduplicating 50-word passages would remove instead.
    """
    keyed_docs = with_unique_key(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    texts = keyed_docs.selectExpr("key AS doc_id", "doc.text")
    removed_expr = "n_bytes - octet_length(kept)"
    byte_stats = find_repeats(texts).selectExpr(
        "doc_id AS key",
        "n_bytes",
        f"{removed_expr} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    word_stats = find_repeats(texts, 50, "words").selectExpr(
        "doc_id AS key", f"{removed_expr} AS n_removed_by_words"
    )
    return (
        keyed_docs.select("key", "doc.doc_id")
        .join(byte_stats, "key")
        .join(word_stats, "key")
        .drop("key")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
