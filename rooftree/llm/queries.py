"""Queries that run the operators with production settings on a data folder or a table of conversations.

Results contain digests instead of token ids and bytes, so they are cheap to compare across runs or engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm import bpe
from rooftree.llm.digests import sha256_concat_by_key
from rooftree.llm.exact_repeats import remove_repeats
from rooftree.llm.fuzzy_passages import remove_fuzzy_passages
from rooftree.llm.jaccard import SimilarityConfig, cluster_similar_documents
from rooftree.llm.language import LanguageIdentifier
from rooftree.llm.neighbours import find_nearest_neighbours
from rooftree.llm.packing import tokenise_and_split, pack_pieces
from rooftree.llm.prefix_trie import build_trie
from rooftree.llm.quality import clean_lines
from rooftree.llm.repair import METRIC_COLUMNS, repair_conversations
from rooftree.llm.token_files import read_documents, write_token_files
from rooftree.llm.tokenizing import DocumentTokenizer, vocabulary_path
from rooftree.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from rooftree.operators.joins import join_lookup
from rooftree.runtime import new_folder_path, new_scratch_path, scratch_space
from rooftree.sources.data_folder import get_table_path

SEQUENCE_LENGTH = 2048
# Conversation ids are bucketed into ranges of 2**_ID_RANGE_BITS, and each bucket is serialised as one string.
_ID_RANGE_BITS = 14


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "documents")).select(
        "doc_id", "text", *extra_columns
    )


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into word-BPE `ids`, split them to fit the sequence length, and checksum each piece."""
    tokenizer = DocumentTokenizer(
        docs.sparkSession, vocabulary_path("word_bpe_49k.json"), end_id=0
    )
    return tokenise_and_split(docs, tokenizer, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack document pieces into as few 2,048-token sequences as can be found, and return each piece's placement."""
    return pack_pieces(
        tokenize_into_pieces(_load_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_LENGTH,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded output."""
    vocabulary = bpe.Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.encode_and_decode(_load_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line violation counts per rule, and `kept` flag."""
    return clean_lines(_load_documents(spark, data_dir)).drop("text", "clean_text")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster, linking documents with at least 85% Jaccard similarity on four-word shingles."""
    return cluster_similar_documents(
        _load_documents(spark, data_dir), SimilarityConfig(n=4, percent=85)
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the 20% of documents marked `held_out`.

    A document with a null id is in neither split: it is excluded from training, and its `held_out` is null.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _load_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    return (
        LanguageIdentifier.fit(docs.where("not held_out"))
        .identify(docs)
        .drop("text", "lang")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in the shared folder, then read them back and return one row per document."""
    output_dir = new_folder_path(spark, "tokens")
    tokenizer = DocumentTokenizer(spark, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(
        _load_documents(spark, data_dir), output_dir, tokenizer, SEQUENCE_LENGTH
    )
    return (
        read_documents(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def exact_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte substring, and return each document's removal counts and remaining text."""
    return remove_repeats(_load_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.col("clean_text").alias("text"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of an earlier passage from each document."""
    return remove_fuzzy_passages(_load_documents(spark, data_dir)).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        "n_words",
        "n_removed_words",
        "passages",
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return each prefix trie node, with a digest of the ids of the conversations that end at it."""
    trie = build_trie(turns, conversations)
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    id_buckets = trie.ends.dropna().groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("part_no")
    )
    return trie.nodes.join(
        sha256_concat_by_key(id_buckets.agg(joined_ids.alias("part")), "node", ","),
        "node",
        "left",
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def repair_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the violations, repair edits and a digest of the repaired turns for each of the `conversations`.

    A conversation with no turns has no violations and needs no edits.
    """
    repaired = repair_conversations(turns)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts = repaired.pages.where("size(turns) > 0").withColumns(
        {
            "part": F.array_join(lines, "\n"),
            "part_no": F.col("page"),
            "is_whole": F.expr("page = 0 and is_last"),
        }
    )
    digests = parts.where("is_whole").select(
        "conv_id", F.sha2("part", 256).alias("sha256")
    )
    digests = digests.union(
        sha256_concat_by_key(parts.where("not is_whole"), "conv_id", "\n")
    )

    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("page", "audit")))["audit"], ""
    ).alias("audit")
    report = join_lookup(
        conversations.select("conv_id").distinct(), repaired.report(audit), ["conv_id"]
    )
    return join_lookup(report, digests, ["conv_id"]).select(
        "conv_id",
        *(
            F.when(F.isnull("audit"), 0).otherwise(F.col(name)).alias(name)
            for name in METRIC_COLUMNS
        ),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, deduplicating large payloads, then read the records back."""
    output_dir = new_folder_path(spark, "archives")
    with scratch_space(spark):
        staging_dir = new_scratch_path(spark, "crawled")
        write_archives(
            spark.read.parquet(get_table_path(data_dir, "pages")), staging_dir
        )
        deduplicate_archives(spark, staging_dir, output_dir)
    records = resolve_revisits(read_archives(spark, output_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
