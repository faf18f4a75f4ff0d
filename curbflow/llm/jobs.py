"""Jobs that run each operator on a full table, read from ``<name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.bpe import round_trip
from curbflow.llm.decontamination import flag_contaminated
from curbflow.llm.extraction import extract_main_text
from curbflow.llm.language import fit_languages, identify_languages
from curbflow.llm.lines import dedup_lines
from curbflow.llm.near_duplicates import DocumentDedupRule, near_duplicate_components
from curbflow.llm.neighbours import nearest_neighbours
from curbflow.llm.quality import score_quality
from curbflow.llm.scoring import fit_language_model, score_corpus
from curbflow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from curbflow.llm.vocabulary import Vocabulary


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag rows in the holdout fold, assigned by a checksum of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.where(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = score_quality(
        docs, labels, host="source", path="lang", targets=("quality", "toxic")
    )
    meets_thresholds = (F.col("quality_score") >= 0.5) & (F.col("toxic_score") <= 0.5)
    return scores.select("doc_id", meets_thresholds.alias("kept"), *scores.columns[1:])


def document_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, Vocabulary.load(tokenizer_path)).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(
        docs, Vocabulary.load(tokenizer_path).merges, training=~held_out(7)
    )
    train_tokens = F.lit(model.counts.tokens).cast("bigint").alias("train_tokens")
    metrics = (
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )
    return score_corpus(model).select("doc_id", held_out(7).alias("held_out"), *metrics)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a checksum of pattern matches, plus all detected spans."""
    scanned = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate components using four-word shingles, and flag the one to keep in each."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), DocumentDedupRule(shingle_words=4)
    )


def document_unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that have a near-duplicate earlier in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


JOBS = (
    page_articles,
    document_languages,
    document_quality,
    document_secrets,
    document_unique_lines,
    document_components,
    document_contamination,
    document_likelihoods,
    document_token_digests,
    embedding_neighbours,
)
