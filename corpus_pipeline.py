"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the directory of input tables.
All but the last preserve their input columns, regardless of column names. Every stage processes
texts without truncation, accepts nulls in any column, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from changewright.llm.boilerplate import drop_boilerplate
from changewright.llm.bpe import encode_documents
from changewright.llm.decontamination import drop_contaminated
from changewright.llm.queries import (
    BYTE_TOKENIZER,
    table,
    resolve_tokenizer_path,
    train_toxicity_lexicon,
)
from changewright.llm.simhash import drop_near_duplicates
from changewright.llm.toxicity import drop_toxic
from changewright.plans.scratch import IterationCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the `labels` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are
    no labels, nothing is dropped.
    """
    return drop_toxic(docs, train_toxicity_lexicon(spark, docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across a source's documents, and recompute `n_chars`.

    No rows are dropped, and null texts remain null. Duplicate pages are counted once, so they
    reach the next stage with their text. Documents with a null source are treated as one source.
    """
    cleaned_df = drop_boilerplate(docs, "source")
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group.

    Null and empty texts form one group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If the
    benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `ids`, `n_tokens` and the decoded `text`.

    Null texts are treated as empty, duplicate rows are preserved, and other columns are dropped.
    """
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), decode=True
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, col("decoded").alias("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is checkpointed as Parquet in the session's shared directory, so losing an
    executor never recomputes an earlier stage. Only the latest checkpoint is retained.
    """
    docs = table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs
