"""Format conversations as training windows with a token budget and a loss mask.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Roles and texts are escaped by inserting a backslash after every ``<`` followed by a pipe or a
backslash. This prevents special-token injection and is always reversible.

Turns are assigned to windows using only the prefix sum of token counts. No step iterates over a
whole conversation, so a very long one is distributed across many tasks. The layout is computed
without the texts, which are then shuffled once, or twice for conversations of thousands of turns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import or_empty
from tickloom.llm.tokens import token_count
from tickloom.plans.rows import join_summary
from tickloom.sources.files import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"
BUDGET_TOKENS = 2048

_BLOCK_TURNS = 4096
_TIEBREAK_CHARS = 24


def format_windows(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history_tokens: int = 512,
    history_turns: int = 4,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window has at most ``budget`` tokens. It repeats the conversation's initial system turn and,
    if they fit, up to ``history_turns`` earlier turns totalling at most ``history_tokens``.
    Returns ``conv_id``, ``first_turn`` (the zero-based index of its first new turn), ``is_last``,
    ``text``, ``n_tokens``, ``n_repeated`` (the number of leading repeated turns), ``over_budget``
    and ``loss_spans``: the ``start`` and exclusive ``end``, in code points, of each new assistant
    text.

    Turns are never truncated: one too long to fit with the system turn gets its own window, flagged
    ``over_budget``. Null roles and texts are treated as empty, and rows with a null ``conv_id``
    form one conversation. Null turn numbers sort last; ties are broken by role, text prefix and
    then content hash. Duplicate rows are kept as separate turns. Other columns are ignored, and
    empty input produces no windows.
    """
    role, text = or_empty("role"), or_empty()
    key = F.struct("conv_id", "turn", F.xxhash64(role, text).alias("content")).alias(
        "key"
    )
    keyed_turns = turns.select(key, role.alias("role"), text.alias("text"))
    n_tokens = token_count(turns.sparkSession, _render_turn(), vocabulary)
    text_prefix = F.left("text", F.lit(_TIEBREAK_CHARS)).alias("beginning")
    turn_sizes = materialize(
        keyed_turns.select("key", "role", text_prefix, n_tokens.alias("n_tokens"))
    )
    layout = _assign_turns_to_windows(
        _with_prefix_sums(turn_sizes), budget, history_tokens, history_turns
    )

    texts = keyed_turns.select("key", _render_turn().alias("text"))
    parts = (
        layout.unionByName(texts, allowMissingColumns=True)
        .withColumns({"conv_id": F.col("key.conv_id"), "block": _block()})
        .repartition("block")
        .withColumn("text", F.max("text").over(Window.partitionBy("block", "key")))
        .where(F.col("place").isNotNull())
    )
    # Single-block conversations are already co-located, so they need no further shuffle.
    single_block_windows = _assemble_windows(
        parts.where(F.col("n_blocks") == 1), budget, "block"
    )
    return single_block_windows.union(
        _assemble_windows(parts.where(F.col("n_blocks") > 1), budget)
    )


def extract_new_turns() -> Column:
    """Parse the ``role`` and ``text`` of each turn in a window, excluding repeated context."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.left(turn, F.length(turn) - len(END) - 1), "\n", 2)
        role = F.replace(fields[0], F.lit("<\\n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    turns = F.split("text", f"\\Q{START}\\E")
    return F.transform(
        F.filter(turns, lambda _, index: index > F.col("n_repeated")), parse_turn
    )


def extract_loss_text() -> Column:
    """Return all text covered by a window's loss mask, unescaped."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform("loss_spans", extract_span), "")


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _render_turn() -> Column:
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<\\n"))
    return F.concat(
        F.lit(START), role, F.lit("\n"), escape(F.col("text")), F.lit(f"{END}\n")
    )


def _block() -> Column:
    turn = F.col("key.turn")
    return F.struct(
        "key.conv_id", turn.isNull().alias("last"), F.floor(turn / _BLOCK_TURNS)
    )


def _with_prefix_sums(turn_sizes: DataFrame) -> DataFrame:
    """Add each turn's index (``place``), cumulative tokens (``end``) and system prompt tokens.

    Prefix sums are computed within blocks of turn numbers, then offset by earlier blocks' totals.
    """
    sort_key = F.struct("key.turn", "role", "beginning", "key.content")
    system_tokens = F.when(F.col("role") == SYSTEM, F.col("n_tokens")).otherwise(0)
    turn_sizes = turn_sizes.withColumn("block", _block())

    conv_window = Window.partitionBy("conv_id")
    block_window = conv_window.orderBy("block")
    block_offsets = (
        turn_sizes.groupBy("block")
        .agg(
            F.count("*").alias("turns"),
            F.sum("n_tokens").alias("tokens"),
            F.min_by(system_tokens, sort_key).alias("system_tokens"),
        )
        .withColumn("conv_id", F.col("block.conv_id"))
        .select(
            "block",
            F.count("*").over(conv_window).alias("n_blocks"),
            F.sum("turns").over(conv_window).alias("n_turns"),
            (F.sum("turns").over(block_window) - F.col("turns")).alias("turns_before"),
            (F.sum("tokens").over(block_window) - F.col("tokens")).alias(
                "tokens_before"
            ),
            F.first("system_tokens").over(block_window).alias("system_tokens"),
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = join_summary(turn_sizes, block_offsets, ["block"]).select(
        "key",
        "n_tokens",
        "n_blocks",
        "n_turns",
        "system_tokens",
        (F.col("turns_before") + F.count("*").over(running_window) - 1).alias("place"),
        (F.col("tokens_before") + F.sum("n_tokens").over(running_window)).alias("end"),
    )
    return materialize(prefix_sums, "turns")


def _assign_turns_to_windows(
    turns: DataFrame, budget: int, history_tokens: int, history_turns: int
) -> DataFrame:
    """Return one row for each turn in each window.

    Token offsets are split into buckets. The first spans the full budget; later ones reserve space
    for the system turn and some history. Turns that end in the same bucket are the new turns of one
    window, except for a turn that starts too early to fit with the others.
    """
    start = F.col("end") - F.col("n_tokens")
    turn_index = F.col("place")
    capacity = F.greatest(budget - F.col("system_tokens"), F.lit(1))
    stride = F.greatest(capacity - history_tokens, F.ceil(capacity / 2))
    bucket = F.greatest(F.ceil((F.col("end") - budget) / stride), F.lit(0))
    overflows = (bucket > 0) & (start < budget + bucket * stride - capacity)
    spans = turns.groupBy("key.conv_id", bucket, overflows).agg(
        F.min("place").alias("first_turn"),
        F.max("place").alias("last_turn"),
        F.min(start).alias("span_start"),
        F.max("end").alias("span_end"),
    )
    history_start = F.greatest(F.col("first_turn") - history_turns, F.lit(0))
    candidate_indices = F.array_union(
        F.lit([0]).cast("array<long>"), F.sequence(history_start, "last_turn")
    )
    candidates = spans.withColumn("place", F.explode(candidate_indices)).select(
        F.struct("conv_id", "place").alias("at"), "first_turn", "span_start", "span_end"
    )

    is_system = (turn_index == 0) & (F.col("system_tokens") > 0)
    fits_history = (F.col("span_end") - start <= capacity) & (
        F.col("span_start") - start <= history_tokens
    )
    return (
        candidates.join(turns.withColumn("at", F.struct("key.conv_id", "place")), "at")
        .where((turn_index >= F.col("first_turn")) | is_system | fits_history)
        .select("key", "first_turn", "place", "n_tokens", "n_blocks", "n_turns")
    )


def _assemble_windows(parts: DataFrame, budget: int, *partition_cols: str) -> DataFrame:
    windows = parts.groupBy(*partition_cols, "conv_id", "first_turn").agg(
        F.sort_array(F.collect_list(F.struct("place", "text"))).alias("parts"),
        F.some(F.col("place") == F.col("n_turns") - 1).alias("is_last"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count_if(F.col("place") < F.col("first_turn")).alias("n_repeated"),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "is_last",
        F.array_join("parts.text", "").alias("text"),
        "n_tokens",
        "n_repeated",
        (F.col("n_tokens") > budget).alias("over_budget"),
        _loss_spans(F.col("parts")).alias("loss_spans"),
    )


def _loss_spans(parts: Column) -> Column:
    assistant_prefix = f"{START}{ASSISTANT}\n"
    prefix_len = len(assistant_prefix)
    suffix_len = len(f"{END}\n")

    def accumulate_spans(acc: Column, part: Column) -> Column:
        end = acc["chars"] + F.length(part["text"])
        span = F.struct(
            (acc["chars"] + prefix_len).alias("start"), (end - suffix_len).alias("end")
        )
        is_target = part["text"].startswith(assistant_prefix) & (
            part["place"] >= F.col("first_turn")
        )
        spans = F.when(is_target, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("chars"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("chars"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
