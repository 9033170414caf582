"""Queries that run the operators with production settings on a directory of Parquet tables.

Each query takes a Spark session and that directory. Tokenizer files are loaded from the directory
set in the TOKENIZER_DIR environment variable. `queries_sql` has DuckDB SQL reference
implementations for some of the queries.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from changewright.llm import (
    bpe,
    pii,
    secret_scan,
    token_records,
    top_k,
    toxicity,
    url_filter,
)
from changewright.llm.boilerplate import drop_boilerplate
from changewright.llm.decontamination import find_leaks
from changewright.llm.packing import pack_documents
from changewright.llm.pii_examples import generate_examples
from changewright.llm.pii_patterns import PATTERN_KINDS
from changewright.llm.pii_segments import Dictionary
from changewright.llm.simhash import find_near_duplicate_groups
from changewright.plans.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
END_OF_PACKED_DOCUMENT_ID = 0
URL_RULES = (
    (url_filter.BLOCK, "net/"),
    (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"),
    (url_filter.ALLOW, "org/fr/"),
)
VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100
MADE_UP_EXAMPLES, CORPUS_EXAMPLES = 9000, 1000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_lexicon(
    spark: SparkSession, documents: DataFrame, sf_dir: str
) -> toxicity.Lexicon:
    return toxicity.learn_lexicon(
        documents, table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def train_pii_tagger(spark: SparkSession, documents: DataFrame) -> pii.Tagger:
    """Train a PII tagger on synthetic sentences and pattern-labeled passages from `documents`."""
    dictionary = Dictionary.of_tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
    examples = generate_examples(spark, MADE_UP_EXAMPLES, dictionary).unionByName(
        pii.label_with_patterns(documents, CORPUS_EXAMPLES), allowMissingColumns=True
    )
    return pii.train_tagger(examples, dictionary)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    documents = table(spark, sf_dir, "documents")
    encoded = bpe.encode_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def site_boilerplate_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate from each document and count the dropped lines."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(documents, "source", dropped_column="n_dropped_lines")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and leaked benchmark items."""
    leaks = find_leaks(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias(
            "leaked_items"
        ),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed, along with the deciding rule or blocked alias."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(table(spark, sf_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    documents = table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(
        documents, train_toxicity_lexicon(spark, documents, sf_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    words = secret_scan.load_dictionary_words(resolve_tokenizer_path(WORD_TOKENIZER))
    findings = secret_scan.find_secrets(table(spark, sf_dir, "documents"), words)
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.CREDENTIAL
    )
    return findings.select(
        "doc_id",
        *_span_summary(col("secrets"), pattern_spans, secret_scan.PATTERN_KINDS),
        array_max("secrets.guess_cost").alias("max_guess_cost"),
    )


def token_record_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and return their offsets and checksums."""
    output_dir = new_scratch_path(spark, "token-records")
    index = token_records.write_token_records(
        table(spark, sf_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return token_records.read_token_records(index, output_dir, packed=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product among all embeddings for every 100th embedding."""
    vectors = table(spark, sf_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=10
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what patterns find, and all spans."""
    documents = table(spark, sf_dir, "documents")
    findings = pii.find_personal_data(documents, train_pii_tagger(spark, documents))
    pattern_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    return findings.select(
        "doc_id", *_span_summary(col("personal_data"), pattern_spans, PATTERN_KINDS)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and checksum."""
    documents = table(spark, sf_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    sequences = pack_documents(
        documents, tokenizer_path, END_OF_PACKED_DOCUMENT_ID, packed=True
    )
    piece_token_ids = substring("ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _span_summary(
    spans: Column, pattern_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return [
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
