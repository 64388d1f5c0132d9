r"""Format conversations as training windows that fit a token budget.

Each turn is serialized as ``<s>role<sep>text</s>``. Markers inside a role or text are escaped by
inserting a backslash after the ``<``, even if they are already escaped, so ``</s>`` becomes
``<\/s>``. Nothing else changes, and ``parse_windows`` restores the original.

Long conversations are split at turn boundaries. Each window starts with the system turn and repeats a
limited history for context. The loss mask covers only the assistant text that is new in the window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BEGIN, SEPARATOR, END = "<s>", "<sep>", "</s>"
# Matches what follows the "<" of an escaped or unescaped marker.
MARKER_LOOKAHEAD = r"(?=\\*(?:s|sep|/s)>)"

# Overhead of the three markers and the role, added to a caller-supplied token count.
TEMPLATE_TOKENS_PER_TURN = 4
TURNS_PER_SECTION = 1_024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + MARKER_LOOKAHEAD, "<")


def add_turn_offsets(conversations: DataFrame, token_count: Column | None) -> DataFrame:
    """Format each turn and compute its position and token offsets in the conversation using prefix sums.

    Sums are computed within sections of turn numbers and then across sections, so a very long
    conversation is spread over many tasks. Returns ``part`` (conv_id, section), ``turn`` (position,
    start, end, piece, loss_chars), the leading ``system`` turn with the same schema or null, and the
    conversation's ``total`` and ``n_sections``. Token offsets are relative to the end of that system
    turn, so it is the only turn with a negative start.
    """
    role = F.coalesce("role", F.lit(""))
    text = escape(F.coalesce("text", F.lit("")))
    section = F.coalesce(
        F.floor(F.col("turn") / TURNS_PER_SECTION), F.lit(2**63 - 1)
    ).alias("section")
    if token_count is None:
        n_bytes = F.octet_length(escape(role)) + F.octet_length(text)
        n_tokens = n_bytes.cast("long") + len(BEGIN + SEPARATOR + END)
    else:
        n_tokens = (
            F.greatest(token_count.cast("long"), F.lit(0)) + TEMPLATE_TOKENS_PER_TURN
        )
    # Struct fields are compared null-safely, so rows with a null conv_id still match in the join.
    turns = conversations.select(
        F.struct("conv_id", section).alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        n_tokens.alias("n_tokens"),
    )
    role = F.col("role")
    text = F.col("text")
    n_tokens = F.col("n_tokens")
    formatted_turn = F.concat(
        F.lit(BEGIN), escape(role), F.lit(SEPARATOR), text, F.lit(END)
    )

    running_window = Window.partitionBy("part.conv_id").orderBy("part.section")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    system_or_null = F.when(
        role == "system", F.struct(text, n_tokens, formatted_turn.alias("piece"))
    )
    first_turn_candidate = F.struct("turn", role, system_or_null.alias("if_system"))
    system_tokens = F.coalesce("opening.n_tokens", F.lit(0))
    section_offsets = (
        turns.groupBy("part")
        .agg(
            F.count("*").alias("size"),
            F.sum(n_tokens).alias("width"),
            F.min(first_turn_candidate).alias("opening"),
        )
        .withColumn("opening", F.first("opening.if_system").over(full_window))
        .select(
            "part",
            "opening",
            (F.sum("size").over(running_window) - F.col("size")).alias("turns_before"),
            (
                F.sum("width").over(running_window) - F.col("width") - system_tokens
            ).alias("tokens_before"),
            (F.sum("width").over(full_window) - system_tokens).alias("total"),
            F.count("*").over(full_window).alias("n_sections"),
        )
    )

    section_window = Window.partitionBy("part").orderBy("turn", role, text, n_tokens)
    position = F.col("turns_before") + F.row_number().over(section_window) - 1
    end = F.col("tokens_before") + F.sum(n_tokens).over(
        section_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    loss_chars = F.when(role == "assistant", F.length(text)).otherwise(0)
    turn_schema = (
        "struct<position: long, start: long, end: long, piece: string, loss_chars: int>"
    )
    system_turn = F.struct(
        F.lit(0), -system_tokens, F.lit(0), "opening.piece", F.lit(0)
    )
    return turns.join(section_offsets, "part").select(
        "part",
        F.struct(position, end - n_tokens, end, formatted_turn, loss_chars)
        .cast(turn_schema)
        .alias("turn"),
        F.when(F.col("opening").isNotNull(), system_turn.cast(turn_schema)).alias(
            "system"
        ),
        "total",
        "n_sections",
    )


def group_turns_into_cells(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Bucket turns into cells by starting token offset, including earlier turns that may serve as history.

    Each cell has its ``turns``, its ``first`` and ``last`` new turn, the ``system`` turn, the budget
    remaining after that turn (``room``), and the part of it available for history (``context``).
    A conversation that fits the budget forms a single cell.
    """
    capacity = F.col("room")
    context = F.col("context")
    stride = F.col("stride")
    start = F.greatest("turn.start", F.lit(0))
    last_cell = F.floor(
        F.least(start + context, F.greatest(F.col("total") - 1, start)) / stride
    )
    cell_cols = ["cell", "room", "context", "total"]
    cell_aggs = [
        F.first("system").alias("system"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    new_turn = F.when(
        start >= F.col("cell") * stride, F.col("turn").dropFields("piece")
    )
    section_cells = (
        turns.withColumn(
            "room", F.greatest(budget + F.coalesce("system.start", F.lit(0)), F.lit(1))
        )
        .withColumn("context", F.least(F.lit(history), F.floor(capacity / 2)))
        .withColumn(
            "stride",
            F.when(F.col("total") <= capacity, capacity).otherwise(capacity - context),
        )
        .withColumn("cell", F.explode(F.sequence(F.floor(start / stride), last_cell)))
        .withColumns({"first": new_turn, "last": new_turn})
        .groupBy("part", "n_sections", *cell_cols)
        .agg(F.collect_list("turn").alias("turns"), *cell_aggs)
        .withColumn("conv_id", F.col("part.conv_id"))
    )

    # Shuffle the text a second time only for conversations whose cells can span sections.
    merged_cells = (
        section_cells.filter(F.col("n_sections") > 1)
        .groupBy("conv_id", *cell_cols)
        .agg(F.flatten(F.collect_list("turns")).alias("turns"), *cell_aggs)
    )
    cells = (
        section_cells.filter(F.col("n_sections") == 1)
        .select(merged_cells.columns)
        .unionByName(merged_cells)
    )
    return cells.filter(F.col("first").isNotNull())


def format_conversations(
    conversations: DataFrame,
    budget: int = 2_048,
    history: int = 256,
    token_count: Column | None = None,
) -> DataFrame:
    """Split ``conversations`` (conv_id, turn, role, text) into formatted windows of up to ``budget`` tokens.

    Each window repeats the conversation's leading system turn and as many complete preceding turns as
    fit in both ``history`` tokens and the budget. Without ``token_count``, each UTF-8 byte of a formatted
    turn counts as a token. This is safe for any script but underfills windows, so pass exact token counts
    if available. Turns are never split or truncated: one that cannot fit gets its own window, flagged
    ``over_budget``.

    Returns conv_id, first_turn (zero-based position of the first new turn), n_repeated (number of turns
    before it in the window), is_last, text, loss_spans (start and end in code points), n_tokens and
    over_budget.

    A null role or text is treated as empty, and null is a valid conversation id. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows count as separate turns. Other columns are
    ignored, and empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    cells = group_turns_into_cells(
        add_turn_offsets(conversations, token_count), budget, history
    )

    # Only a cell's last turn can exceed the budget. If it does, it gets its own window.
    first = F.col("first")
    last = F.col("last")
    capacity = F.col("room")
    context = F.col("context")
    first_start = F.greatest(first["start"], F.lit(0))
    is_single_window = (last["end"] - first_start <= capacity) | (
        last["start"] <= first_start
    )
    spans = F.when(
        is_single_window, F.array(first.withField("end", last["end"]))
    ).otherwise(F.array(first.withField("end", last["start"]), last))
    span, window_turns = F.col("span"), F.col("shown")
    history_start = F.least(
        span["start"], F.greatest(span["start"] - context, span["end"] - capacity)
    )
    turns_in_range = F.filter(
        F.sort_array("turns"),
        lambda turn: (turn["start"] >= F.greatest(history_start, F.lit(0)))
        & (turn["end"] <= span["end"]),
    )
    windows = cells.withColumn("span", F.explode(spans)).withColumn(
        "shown", F.concat(F.array_compact(F.array("system")), turns_in_range)
    )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        n_chars = acc["n_chars"] + F.length(turn["piece"])
        end = n_chars - len(END)
        target = F.struct((end - turn["loss_chars"]).alias("start"), end.alias("end"))
        is_target = (turn["loss_chars"] > 0) & (turn["position"] >= span["position"])
        targets = F.when(is_target, F.array_append(acc["targets"], target)).otherwise(
            acc["targets"]
        )
        return F.struct(n_chars.alias("n_chars"), targets.alias("targets"))

    empty_targets = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("n_chars"), empty_targets.alias("targets"))
    n_tokens = F.aggregate(
        window_turns,
        F.lit(0).cast("long"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows.select(
        "conv_id",
        span["position"].alias("first_turn"),
        F.size(
            F.filter(window_turns, lambda turn: turn["position"] < span["position"])
        ).alias("n_repeated"),
        (span["end"] == F.col("total")).alias("is_last"),
        F.array_join(window_turns["piece"], "").alias("text"),
        F.aggregate(window_turns, initial_acc, accumulate_loss_spans)["targets"].alias(
            "loss_spans"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows, adding their new ``turns`` (role, text) and the ``targets`` under the loss mask."""

    def parse_turn(formatted_turn: Column) -> Column:
        role_and_text = F.split(
            F.substr(formatted_turn, F.lit(len(BEGIN) + 1)), SEPARATOR
        )
        return F.struct(
            unescape(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    def extract_target(span: Column) -> Column:
        return unescape(
            F.substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        F.split("text", END),
        lambda turn, index: (index >= F.col("n_repeated")) & (turn != ""),
    )
    return windows.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Checksum each conversation parsed from its windows, to verify that nothing is lost or duplicated.

    ``turns_sha256`` covers every turn's role and text, each followed by a newline, and ``loss_sha256``
    covers all text under the loss mask. SHA-256 cannot be combined from partial hashes, so unlike
    formatting, this step collects a conversation's full text into a single row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join("targets", "")

    # Hash single-window conversations before the shuffle, and all others after it.
    texts = [F.array_join(lines, ""), loss_text]
    is_single_window = (F.col("first_turn") == 0) & F.col("is_last")
    part = F.when(
        is_single_window, F.array([F.sha2(text, 256) for text in texts])
    ).otherwise(F.array(texts))

    def compute_checksum(index: int) -> Column:
        joined = F.array_join(F.transform("parts", lambda part: part[index]), "")
        return F.when(F.size("parts") == 1, joined).otherwise(F.sha2(joined, 256))

    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(F.struct("first_turn", part.alias("part"))))[
                "part"
            ].alias("parts"),
            F.sum(F.length(loss_text)).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.max("n_tokens").alias("max_window_tokens"),
        )
        .select(
            "conv_id",
            "n_turns",
            compute_checksum(0).alias("turns_sha256"),
            "loss_chars",
            compute_checksum(1).alias("loss_sha256"),
            "formatted_chars",
            F.size("parts").alias("n_windows"),
            "max_window_tokens",
        )
    )


def check_round_trip(
    conversations: DataFrame, budget: int = 2_048, history: int = 256
) -> DataFrame:
    """Format the conversations, then parse and checksum them with ``audit_windows``."""
    return audit_windows(format_conversations(conversations, budget, history))


def chat_windows(
    spark: SparkSession, data_dir: str, budget: int = 2_048, history: int = 256
) -> DataFrame:
    """Format all conversations as training windows."""
    return format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), budget, history
    )
