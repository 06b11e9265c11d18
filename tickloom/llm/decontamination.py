"""Find and remove benchmark text in training documents, using only built-in Spark functions.

The benchmark's word windows (n-grams) are broadcast as a hash set. During the scan, document
windows are prefiltered by first word and length, then probe the set by hash. Each match is verified
by comparing its words, and only matches are shuffled.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A benchmark item
shorter than the window width forms a single window. Null text is treated as empty in both inputs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import or_empty, row_key
from tickloom.plans.rows import broadcast_if_small, pushdown_barrier
from tickloom.sources.files import materialize

WINDOW_WORDS = 10

# Above this size, the benchmark windows fall back to a shuffle join.
MAX_BROADCAST_BYTES = 2**27

# Hash first words into a fixed number of buckets to bound their broadcast size for any benchmark.
_FIRST_WORD_BUCKETS = 2**18

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD_CHARS = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    For each row, returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a
    matching window), ``item_ids`` (sorted, distinct and non-null) and ``spans`` (the ``start`` and
    exclusive ``end`` word offsets of each run of matched words). Rows with null or duplicate ids
    are evaluated independently on their full text. Other columns are ignored, empty input produces
    empty output, and an empty benchmark matches nothing.
    """
    n_words = F.regexp_count(or_empty(), F.lit(f"[{_WORD_CHARS}]+")).cast("long")
    word_counts = docs.select(
        "doc_id", row_key("doc_id", "text").alias("row"), n_words.alias("n_words")
    )
    return word_counts.join(_hits(docs, benchmark, width), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    matches = broadcast_if_small(
        materialize(_hits(docs, benchmark, width).select("row"), "hits")
    )
    return docs.join(
        matches, row_key(docs["doc_id"], docs["text"]) == matches["row"], "left_anti"
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows and columns."""
    keyed_docs = docs.select(
        row_key("doc_id", "text").alias("row"), F.struct("*").alias("doc")
    )
    text, spans = F.col("doc.text"), F.col("spans")
    leading_separators = F.regexp_extract(text, f"^[^{_WORD_CHARS}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[{_WORD_CHARS}]+[^{_WORD_CHARS}]*"), 0)
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size("words")),
        lambda start, end: F.array_join(F.slice("words", start + 1, end - start), ""),
    )
    clean_text = F.when(spans.isNull(), text).otherwise(
        F.concat(leading_separators, F.array_join(clean_segments, ""))
    )
    return (
        keyed_docs.join(_hits(docs, benchmark, width), "row", "left")
        .select(
            "doc", "spans", pushdown_barrier(words=F.when(spans.isNotNull(), words))
        )
        .select(F.col("doc").withField("text", clean_text).alias("doc"))
        .select("doc.*")
    )


def _words(text: str) -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        or_empty(text), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _first_word_bucket(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(_FIRST_WORD_BUCKETS - 1)


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct word windows of each benchmark item."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return materialize(
        benchmark.select("item_id", _words("text").alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), width).alias("tested"))
        .distinct(),
        "benchmark",
    )


def _broadcast_if_small(windows: DataFrame) -> DataFrame:
    row_bytes = F.octet_length(F.array_join("tested", "")) + 16 * F.size("tested") + 64
    can_broadcast = (
        windows.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    return F.broadcast(windows) if can_broadcast else windows


def _hits(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    benchmark_windows = _benchmark_windows(benchmark, width)
    doc_window = F.col("window")
    item_window = F.col("tested")
    prefilter_keys = benchmark_windows.select(
        _first_word_bucket(item_window[0]).alias("opening"),
        F.size(item_window).alias("width"),
    )
    # Express word equality as a range so it stays out of the join key and only runs on hash matches.
    join_condition = (
        F.xxhash64(doc_window) == F.xxhash64(item_window)
    ) & doc_window.between(item_window, item_window)
    window_positions = F.sequence("start", F.col("start") + F.size(item_window) - 1)
    matched_positions = F.col("hit")
    span_starts = F.filter(
        matched_positions,
        lambda pos, i: ~F.get(matched_positions, i - 1).eqNullSafe(pos - 1),
    )
    span_ends = F.filter(
        matched_positions,
        lambda pos, i: ~F.get(matched_positions, i + 1).eqNullSafe(pos + 1),
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return (
        docs.select(
            pushdown_barrier(row=row_key("doc_id", "text"), words=_words("text"))
        )
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(prefilter_keys.distinct()),
            _first_word_bucket(F.col("word")) == F.col("opening"),
        )
        .select(
            "row",
            "start",
            F.slice("words", F.col("start") + 1, "width").alias("window"),
        )
        .join(_broadcast_if_small(benchmark_windows), join_condition)
        .groupBy("row")
        .agg(
            F.collect_set(window_positions).alias("places"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .select(
            "*",
            pushdown_barrier(hit=F.sort_array(F.array_distinct(F.flatten("places")))),
        )
        .select(
            "row",
            F.size(matched_positions).cast("long").alias("n_hit"),
            F.sort_array("item_ids").alias("item_ids"),
            spans.alias("spans"),
        )
    )
