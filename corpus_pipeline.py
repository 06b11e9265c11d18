"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last only filter ``docs``,
preserving any extra columns regardless of name. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.cli import build_command_parser, run_command
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.jobs import read_input, fit_toxicity_on_training_folds
from tickloom.llm.packing import pack_documents
from tickloom.llm.toxicity import drop_toxic
from tickloom.llm.weak_labels import drop_low_quality
from tickloom.sources.files import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or more on a string-kernel model trained on labelled documents.

    Filtering depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept.
    """
    labelled_docs, labels = (
        read_input(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_on_training_folds(labelled_docs, labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.5 on a quality classifier trained on weakly labelled ``docs``.

    Filtering depends only on the text, so duplicate rows are kept or dropped together. Null texts
    and texts with no words are dropped.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Identical rows are deduplicated too. Rows with no words or a null id are not grouped and are
    always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text.

    Filtering depends only on the text, so duplicate rows are kept or dropped together. Null and
    empty texts are kept.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each a position in a training sequence.

    Every row is packed regardless of its id. A null or empty text yields only the end-of-document
    token.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_command(build_command_parser([run], "corpus_pipeline.py", __doc__).parse_args())
