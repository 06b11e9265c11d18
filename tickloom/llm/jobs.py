"""Ready-to-run corpus jobs over a directory of Parquet tables, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.chat import BUDGET_TOKENS, format_windows
from tickloom.llm.decontamination import WINDOW_WORDS, measure_contamination
from tickloom.llm.jaccard import SHINGLE_WORDS, THRESHOLD, find_similar_groups
from tickloom.llm.license_notices import CATEGORIES
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    cut_into_pieces,
    pack_documents,
    pack_pieces,
)
from tickloom.llm.quality_rules import apply_quality_rules
from tickloom.llm.style_tree import extract_main_text
from tickloom.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    sample_labelled_examples,
    score_toxicity,
)
from tickloom.llm.url_filter import ALLOW, BLOCK, filter_urls
from tickloom.llm.weak_labels import score_quality
from tickloom.session import configure
from tickloom.sources.datasets import table_location

# (host, path, verdict) rules that take precedence over the link graph.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

FOLDS = 5

# Spark's default batch sizes are tuned for small rows.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_input(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Configure the session for text data and read ``table_name`` from the ``source`` directory."""
    for key, value in TEXT_SPARK_CONF.items():
        spark.conf.set(key, value)
    return configure(spark).read.parquet(table_location(spark, source, table_name).path)


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the licenses detected in each document and their most restrictive category."""
    scanned = scan_licenses(read_input(spark, source, "documents"))
    matched_categories = F.array_intersect(F.lit(list(CATEGORIES)), "matches.category")
    return scanned.select(
        "doc_id",
        F.size("matches").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.try_element_at(matched_categories, F.lit(-1)).alias("category"),
        F.array_max("matches.containment").alias("containment"),
    )


def packed_documents(
    spark: SparkSession, source: str, *, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_input(spark, source, "documents"), capacity)


def build_packing_manifest(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum."""
    chunks = cut_into_pieces(docs, capacity).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(chunks.drop("ids"), capacity)


def training_sequences(
    spark: SparkSession,
    source: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Return the token ids and document start offsets of each packed sequence."""
    docs = read_input(spark, source, "documents")
    return assemble_sequences(pack_documents(docs, capacity, vocabulary))


def near_duplicate_groups(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return find_similar_groups(read_input(spark, source, "documents"), threshold, width)


def quality_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's text statistics, perplexity and whether it passes the quality rules."""
    return apply_quality_rules(read_input(spark, source, "documents"))


def chat_windows(
    spark: SparkSession,
    source: str,
    *,
    budget: int = BUDGET_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Format conversations as training windows with a loss mask."""
    return format_windows(
        read_input(spark, source, "conversations"), budget, vocabulary=vocabulary
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_input(spark, source, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation."""
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )
    return filter_urls(read_input(spark, source, "pages"), rules)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_input(spark, source, "documents")
    scores = score_toxicity(
        docs, fit_toxicity_on_training_folds(docs, read_input(spark, source, "labels"))
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def fit_toxicity_on_training_folds(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, excluding labels in the held-out fold."""
    return fit_toxicity(sample_labelled_examples(docs, labels.where(~held_out())))


def held_out() -> Column:
    """Return whether ``doc_id`` belongs to the held-out evaluation fold."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def benchmark_overlap(
    spark: SparkSession, source: str, *, width: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched item ids."""
    docs, benchmark = (
        read_input(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return measure_contamination(docs, benchmark, width).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's model-based quality score and whether it passes the filter."""
    return score_quality(read_input(spark, source, "documents"))


JOBS = (
    license_report,
    packed_documents,
    training_sequences,
    near_duplicate_groups,
    quality_rule_report,
    chat_windows,
    page_texts,
    url_verdicts,
    toxicity_scores,
    benchmark_overlap,
    quality_scores,
)
