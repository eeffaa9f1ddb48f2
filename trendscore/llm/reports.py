"""Reports that run each operator on a full table, replacing large outputs with digests so runs are easy to compare.

``location`` is a directory of ``<table>.parquet`` datasets. Vocabularies are loaded from ``tokenizer_dir``, which
defaults to the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trendscore.llm import chat
from trendscore.llm.decontamination import find_contamination
from trendscore.llm.embeddings import group_similar_vectors
from trendscore.llm.encoding import DocumentEncoder, tokenizer_path
from trendscore.llm.language import fit_language_identifier, identify_languages
from trendscore.llm.main_text import extract_main_text
from trendscore.llm.packing import split_into_pieces, pack_pieces
from trendscore.llm.simhash import group_near_duplicates
from trendscore.llm.substrings import remove_repeated_passages
from trendscore.llm.token_counts import UnigramVocabulary, count_tokens
from trendscore.llm.token_files import read_token_files, write_token_files
from trendscore.sources.scratch import create_scratch_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
COUNTING_VOCABULARY = "piece_bpe_32k.model"
EXPORT_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows, then hash the turns and loss text parsed from the formatted output."""
    conversations = chat.format_reply_trees(chat.turns_to_reply_trees(turns))
    formatted = col("formatted")
    parsed = conversations.withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "loss": chat.extract_loss_text(formatted, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, location, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return identify_languages(
        docs.drop("lang"), fit_language_identifier(docs.filter("NOT held_out"))
    ).drop("text")


def document_token_counts(
    spark: SparkSession, location: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token count, unigram token count and log-probability."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_document_texts(spark, location), vocabulary).drop("text")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, location), keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words in 10-word passages shared with the benchmark and hash the matching item ids."""
    return find_contamination(
        _read_document_texts(spark, location), read_table(spark, location, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the article text of each page."""
    extracted = extract_main_text(
        read_table(spark, location, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exported_tokens(
    spark: SparkSession,
    location: str,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``folder`` (default: scratch space), then read back and summarize them."""
    folder = folder or create_scratch_folder(spark, "tokens")
    encoder = DocumentEncoder(
        spark, tokenizer_path(EXPORT_VOCABULARY, tokenizer_dir), END_ID
    )
    write_token_files(_read_document_texts(spark, location), folder, encoder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(_read_document_texts(spark, location)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.95), its group, and whether deduplication keeps it."""
    return group_similar_vectors(read_table(spark, location, "embeddings"))


def packing_plan(
    spark: SparkSession, location: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 1,024-token sequences."""
    encoder = DocumentEncoder(
        spark, tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), END_ID
    )
    pieces = split_into_pieces(
        _read_document_texts(spark, location), encoder, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_document_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents").select("doc_id", "text")
