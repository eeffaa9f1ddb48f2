"""Pipeline from raw documents to packed training sequences, built on the ``trendscore.llm`` operators.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
including any extra ones. ``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``.
Every stage accepts null or duplicate ids and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from trendscore.llm.decontamination import find_contamination
from trendscore.llm.encoding import DocumentEncoder, tokenizer_path
from trendscore.llm.language import fit_language_identifier, identify_languages
from trendscore.llm.packing import split_into_pieces, pack_pieces
from trendscore.llm.reports import (
    END_ID,
    PACKING_VOCABULARY,
    SEQUENCE_TOKENS,
    read_table,
)
from trendscore.llm.simhash import drop_near_duplicates
from trendscore.llm.substrings import remove_repeated_passages
from trendscore.sources.scratch import IterationState, releasing_shuffles

_READ_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop unrecognised, null or letterless texts."""
    aliased_docs = _alias_passthrough_columns(docs)
    identifier = fit_language_identifier(aliased_docs, trust_labels=False)
    return _restore_column_names(
        identify_languages(aliased_docs, identifier).filter("NOT rejected"), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word passages, update ``n_chars``, and drop documents that become empty.

    Rows with no such passage, including null or empty texts, are unchanged. Duplicate rows count as repeats.
    """
    deduped_docs = remove_repeated_passages(_alias_passthrough_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    new_values = {"text": col("kept_text"), "n_chars": length("kept_text")}
    updates = {
        name: when(col("n_removed") > 0, value).otherwise(col(name))
        for name, value in new_values.items()
        if name in deduped_docs.columns
    }
    return _restore_column_names(deduped_docs.withColumns(updates), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words from a benchmark item. Null and empty texts are kept."""
    flagged_docs = find_contamination(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_docs.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token ``ids`` and sequence position. Null text yields only the end id."""
    pieces = split_into_pieces(
        docs,
        DocumentEncoder(spark, tokenizer_path(PACKING_VOCABULARY), END_ID),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        with releasing_shuffles(spark):
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _READ_COLUMNS else f"other_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
