"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination, tokenization.

Each stage processes the full output of the previous stage and writes a Parquet table for the next one. Every stage
except the last preserves its input schema, so extra columns pass through regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.bpe import round_trip
from curbflow.llm.decontamination import drop_contaminated
from curbflow.llm.jobs import read_table
from curbflow.llm.language import fit_languages, filter_known_languages
from curbflow.llm.lines import drop_repeated_lines
from curbflow.llm.near_duplicates import drop_near_duplicates
from curbflow.llm.vocabulary import Vocabulary
from curbflow.workspace import resolve_output_dir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop documents that match no known language.

    Null texts and texts with no letters are also dropped. A document is not filtered on its own label, even if null.
    """
    return filter_known_languages(docs, fit_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each near-duplicate group, drop documents with no lines left, and recompute ``n_chars``.

    Null and blank texts pass through unchanged. Duplicate rows keep the same lines; the next stage deduplicates them.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains most of an item in the ``benchmark`` table, or a long verbatim span of one.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, the token count, and checksums of the ids and the decoded text.

    A null or empty text has no tokens.
    """
    return round_trip(docs, Vocabulary.load(), keep_ids=True).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``out_dir`` or the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    base_dir = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
