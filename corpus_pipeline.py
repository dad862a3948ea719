"""Five-stage pipeline that converts raw documents into a token stream in training order.

Each stage consumes the output of the previous one. Stage outputs are checkpointed to Parquet and
read back, so losing an executor recomputes at most part of one stage.

Every stage except the last preserves all input columns, regardless of name. The first stage drops
null and empty texts, and the second removes duplicate rows. Null is a valid ID and a valid source,
and different texts that share an ID remain separate documents. Empty input produces empty output.
See each operator's documentation for how it handles these cases when used on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm.curriculum import (
    apply_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from wickwork.llm.decontamination import drop_contaminated
from wickwork.llm.encoding import tokenizer_file
from wickwork.llm.frames import new_staging_path
from wickwork.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from wickwork.llm.quality_rules import drop_low_quality
from wickwork.llm.queries import (
    EOS_TOKEN_ID,
    SOURCE_SCHEDULES,
    TRAINING_TOKENIZER,
    summarize_stored_documents,
)
from wickwork.llm.token_files import write_token_files
from wickwork.sources.dataset import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the first document per group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and sort them into training order."""
    return apply_training_order(
        docs,
        plan_curriculum(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)),
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the storage order of ``docs`` and return a summary of their contents."""
    # Spark numbers part files sequentially. Sort by length first: they gain a digit at 100,000.
    file_name = F.input_file_name()
    storage_order = [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    output_dir = new_staging_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        tokenizer_file(TRAINING_TOKENIZER),
        EOS_TOKEN_ID,
        order=storage_order,
    )
    return summarize_stored_documents(spark, output_dir).withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return a summary of the token files."""
    staging_dir = new_staging_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
