"""Reports that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from wickwork.llm.decontamination import find_contamination
from wickwork.llm.encoding import tokenizer_file
from wickwork.llm.frames import new_staging_path
from wickwork.llm.language_model import score_documents
from wickwork.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from wickwork.llm.quality_classifier import classify_quality
from wickwork.llm.quality_rules import evaluate_quality_rules
from wickwork.llm.repeated_spans import remove_repeated_spans
from wickwork.llm.token_counts import count_tokens
from wickwork.llm.token_files import read_token_files, write_token_files
from wickwork.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from wickwork.sources.dataset import read_raw_table, read_table

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Mean weights are 1, 2 and 3. The mix starts near uniform and shifts towards the third schedule.
SOURCE_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=4, min_percent=80)
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    docs = read_raw_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing repeated substrings of at least 200 bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_bytes"),
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_curriculum(
        docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    )
    first_position = F.get("positions", 0).alias("first_position")
    mix_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    )
    return mix_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_raw_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality and toxicity probabilities, with source as site and language as section."""
    docs = read_raw_table(spark, data_dir, "documents")
    return classify_quality(
        docs, read_table(spark, data_dir, "labels"), "source", "lang"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the weighted quality rules."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "p_good"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 80% of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in id order and summarize the files' contents."""
    docs = read_raw_table(spark, data_dir, "documents")
    token_dir = new_staging_path(spark, "tokens")
    write_token_files(docs, token_dir, tokenizer_file(TRAINING_TOKENIZER), EOS_TOKEN_ID)
    return summarize_stored_documents(spark, token_dir)


def summarize_stored_documents(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read token files and return each document's offset, token count and checksum."""
    decoded_df = read_token_files(spark, token_dir)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
