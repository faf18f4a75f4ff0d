"""Remove exact and near-duplicate lines across a corpus.

Each line is lowercased, has its whitespace trimmed and collapsed, and is converted to a set of character shingles. A
line shorter than the shingle size yields one shingle. MinHash LSH finds candidates, each match is verified against
the full shingle sets, and only the first line of each connected component, in corpus order, is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray, random_odd_multipliers
from curbflow.llm.banding import Banding, find_candidate_groups
from curbflow.llm.frames import (
    digest,
    with_lookup_column,
    temp_column_name,
    stored,
    sanitize_text,
    with_derived_columns,
)
from curbflow.llm.linking import JaccardSimilarity, assign_clusters
from curbflow.llm.shingles import characters, shingles
from curbflow.llm.tasks import iter_text_chunks
from curbflow.operators.joins import LookupTable

_WHITESPACE = " \t\x0b\x0c\r"
# Small enough that a batch's shingles stay in CPU cache across all MinHash permutations.
_SIGNATURE_BATCH_BYTES = 96 << 10
# This many line numbers have about the same broadcast size as one narrow row.
_NUMBERS_PER_ROW = 16


@dataclass(frozen=True)
class LineDedupRule:
    """Near-duplicate criteria for lines. The default banding has 99.96% recall at 80% similarity and 99.999% at 85%."""

    shingle_chars: int = 8
    percent: int = 80
    banding: Banding = Banding(bands=20, rows=5)

    def shingles(self, lines: pa.Array) -> RaggedArray:
        trimmed = pc.ascii_trim(pc.utf8_lower(lines), _WHITESPACE)
        collapsed = pc.replace_substring_regex(
            trimmed, f"[{_WHITESPACE}]{{2,}}|[{_WHITESPACE[1:]}]", " "
        )
        return shingles(characters(collapsed), self.shingle_chars)

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute MinHash signatures, one row per line. Lines must not be blank."""
        multipliers = random_odd_multipliers(
            self.banding.coordinates, np.uint32, seed=1
        )
        batch_signatures = []
        for batch in iter_text_chunks(lines, _SIGNATURE_BATCH_BYTES):
            batch_shingles = self.shingles(batch)
            hashes, starts = (
                batch_shingles.values.astype(np.uint32),
                batch_shingles.offsets[:-1],
            )
            batch_signatures.append(
                np.array(
                    [
                        np.minimum.reduceat(hashes * factor, starts)
                        for factor in multipliers
                    ]
                )
            )
        return np.concatenate(batch_signatures, axis=1).T


def dedup_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the counts ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and never truncated. Each component keeps its first line, ordered by ``doc_id``
    (nulls last) and then by position; documents that share an id are ordered by a hash of the text. Rows with the
    same id and text are treated as one document and get the same result. Blank lines are neither counted nor removed,
    and null text stays null. Existing count columns are replaced, other columns pass through, and empty input yields
    empty output.
    """
    return _remove_duplicate_lines(docs, rule, "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Like ``dedup_lines``, but omit the counts and drop non-blank documents whose lines were all removed."""
    line_count_col = temp_column_name()
    removed_count_col = temp_column_name()
    deduped = _remove_duplicate_lines(docs, rule, line_count_col, removed_count_col)
    return deduped.where(
        (F.col(removed_count_col) == 0)
        | (F.col(removed_count_col) < F.col(line_count_col))
    ).drop(line_count_col, removed_count_col)


def _remove_duplicate_lines(
    docs: DataFrame, rule: LineDedupRule, line_count_col: str, removed_count_col: str
) -> DataFrame:
    duplicates_col = temp_column_name()
    duplicates_by_doc = (
        _find_duplicate_lines(docs, rule)
        .groupBy(F.col("document").alias("key"))
        .agg(F.collect_set("number").alias("value"))
    )
    annotated = with_lookup_column(
        docs,
        _document_key(),
        duplicates_by_doc,
        duplicates_col,
        weight=1 + F.size(duplicates_col) / _NUMBERS_PER_ROW,
    )

    def build_output_columns(lines: Column) -> dict[str, Column]:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(duplicates_col)
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )
        return {
            "text": F.when(F.isnull(duplicates_col), F.col("text")).otherwise(
                deduped_text
            ),
            line_count_col: F.size(F.filter(lines, _is_non_blank)).cast("bigint"),
            removed_count_col: F.coalesce(F.array_size(duplicates_col), F.lit(0)).cast(
                "bigint"
            ),
        }

    return with_derived_columns(annotated, _split_lines(), build_output_columns).drop(
        duplicates_col
    )


def _document_key() -> Column:
    return digest("doc_id", "text")


def _split_lines() -> Column:
    return F.split(sanitize_text("text"), "\n")


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)) != ""


def _find_duplicate_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``document`` and ``number`` of every line except the first in each component."""
    # Wrap the key in its own generator; otherwise Spark rehashes the whole document for each line.
    keyed_docs = docs.select(
        "doc_id", "text", F.explode(F.array(_document_key())).alias("document")
    )
    lines = keyed_docs.select(
        "doc_id", "document", F.posexplode(_split_lines()).alias("number", "text")
    )
    lines = lines.where(_is_non_blank(F.col("text")))
    position = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "document", "number"
    )
    occurrences = stored(
        lines.select(position.alias("place"), digest("text").alias("digest"))
    )

    def compute_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return rule.banding.buckets(rule.signatures(batch["text"]))

    hashed_lines = lines.select(digest("text")["high"].alias("member"), "text")
    candidate_groups = find_candidate_groups(
        hashed_lines, compute_buckets, occurrences.count() * rule.banding.bands
    )
    members = _filter_duplicate_candidates(
        assign_clusters(
            occurrences,
            candidate_groups,
            lines,
            JaccardSimilarity(rule.shingles, rule.percent),
        )
    )
    first_occurrences = members.groupBy("class").agg(F.min("place").alias("first"))
    duplicates = (
        LookupTable(first_occurrences, ["class"])
        .joined_to(members)
        .where("place != first")
    )
    return duplicates.select("place.document", "place.number")


def _filter_duplicate_candidates(members: DataFrame) -> DataFrame:
    """Keep lines whose cluster may have other members.

    Counting by a single integer key needs no sort, unlike finding each cluster's first occurrence.
    """
    keyed_members = members.withColumn("mark", F.col("class.high"))
    duplicate_keys = (
        keyed_members.groupBy("mark").count().where("count > 1").select("mark")
    )
    return stored(
        LookupTable(duplicate_keys, ["mark"])
        .joined_to(keyed_members, "left_semi")
        .drop("mark")
    )
