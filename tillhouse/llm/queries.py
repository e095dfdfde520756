"""Queries that run each operator on a full table and summarize texts and token ids as counts and checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import quality
from tillhouse.llm.corpus import encode_utf8, split_on_whitespace
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.runtime import store
from tillhouse.llm.sharding import assign_shards, shard_for_key
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.spans import total_span_length
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import extract_pages, read_archives, write_archives
from tillhouse.session import new_scratch_path

NUM_SHARDS = 40


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _join_distinct_labels(labels: Column | str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the quality ledger and return each document's metrics, failed rules and policy results."""
    ledger = store(
        quality.build_ledger(read_table(spark, sf_dir, "documents")), "quality-ledger"
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.STANDARD_POLICY.keeps().alias("kept"),
        quality.STRICT_POLICY.keeps().alias("kept_if_strict"),
        "failed_bits",
        _join_distinct_labels(quality.failed_rules()).alias("failed_rules"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's licence phrase positions and the licences detected from its phrases and notices."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _join_distinct_labels("phrases.label").alias("base_labels"),
        _join_distinct_labels("labels").alias("labels"),
        "score",
    )


def rendezvous_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 equally weighted shards, and its shard after scaling to 41."""
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(encode_utf8("text")).cast("bigint") + 16).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    shard_after_resize = shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        *records.columns, F.lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicates as revisit records, and summarize the records read back."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    pages = extract_pages(read_archives(spark, output_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and return counts and a checksum per document."""
    deduplicated = remove_repeated_windows(
        read_table(spark, sf_dir, "documents"), window=20
    ).select(
        "doc_id",
        split_on_whitespace("text").alias("words"),
        total_span_length("removed_spans").alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def token_files_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids to seekable files, and summarize the documents read back."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), output_dir)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest overlap."""
    flagged = flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return counts and a checksum per document."""
    n_removed = total_span_length("removed_spans")
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), length=100
    ).select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed piece."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents with their BM25 neighbours into 1,024-token sequences, returning one row per piece."""
    return with_checksums(
        pack_documents(read_table(spark, sf_dir, "documents"), window=1024)
    ).drop("token_ids")
