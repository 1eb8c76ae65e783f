"""Chat template for formatting message paths as training text with a loss mask, and parsing them back.

Each turn is ``<turn>role<text>text</turn>`` followed by a newline. To prevent turn injection, roles and
texts are escaped by doubling backslashes and inserting one after the ``<`` of each control token.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flatscope.llm.reply_trees import find_large_trees
from flatscope.operators.joins import lookup_join
from flatscope.storage.scratch import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

# Trees with at most this many message and path rows combined run in one task, so their text is shuffled only once.
# Larger trees are first joined to their paths by message key.
MAX_COLLECTED_ROWS = 2048

_CONTROL_TOKEN_START_PATTERN = "<(?=turn>|text>|/turn>)"
_MESSAGE_KEYS = ["tree_id", "message_id"]
_PATH_KEYS = ["tree_id", "branch"]
_POSITION_COLUMNS = ["branch", "branch_score", "position"]


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    trained_role: str = "assistant",
    messages_per_part: int = 2048,
) -> DataFrame:
    """Format each path from ``select_best_paths`` as a conversation of ``messages`` (tree_id, message_id, role, text).

    Returns ``tree_id``, ``branch``, ``branch_score``, the formatted ``text`` and ``loss_spans``:
    the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` message text.
    To bound row size, conversations with more than ``messages_per_part`` messages are split into
    ``n_parts`` rows. Concatenating their texts in order of the zero-based ``part`` gives the full
    conversation. Spans are relative to each row's own text.

    Null roles and texts are treated as empty strings. Rows with a duplicate message ID become separate
    turns in the same part, ordered by role and text. Other columns are ignored.
    """
    if messages_per_part < 1:
        raise ValueError("A part must hold at least one message.")
    contents = messages.select(
        *_MESSAGE_KEYS,
        *(F.coalesce(column, F.lit("")).alias(column) for column in ("role", "text")),
    )
    positions = paths.select(*_MESSAGE_KEYS, *_POSITION_COLUMNS)
    large_trees = find_large_trees(
        contents.select("tree_id").union(positions.select("tree_id")),
        min(MAX_COLLECTED_ROWS, messages_per_part),
    )
    if large_trees.isEmpty():
        return _format_whole(contents, positions, trained_role)

    contents, positions = (
        lookup_join(df, large_trees, ["tree_id"], sizes=large_trees)
        for df in (contents, positions)
    )
    is_small = F.isnull("n_rows")
    small_conversations = _format_whole(
        contents.where(is_small), positions.where(is_small), trained_role
    )
    contents, positions = (
        df.where(~is_small).drop("n_rows") for df in (contents, positions)
    )
    return small_conversations.unionByName(
        _format_in_parts(contents, positions, trained_role, messages_per_part)
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape backslashes and chat template control tokens."""
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")),
        _CONTROL_TOKEN_START_PATTERN,
        r"<\\",
    )


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT_START, 1), TURN_START, -1)
        return F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(F.substring_index(turn, TEXT_START, -1)).alias(
                "text"
            ),
        )

    return F.transform(
        F.filter(F.split(formatted_text, TURN_END), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(formatted_text: Column, spans: Column) -> Column:
    """Return the training target: the text in the loss spans, concatenated and unescaped."""

    # Spark's substring scans from the start of the string, which is quadratic over the spans of a long conversation.
    @F.arrow_udf("string")
    def concat_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), masks.to_pylist(), strict=True)
        span_texts = (
            [text[span["start"] : span["start"] + span["length"]] for span in mask]
            for text, mask in pairs
        )
        return pa.array(map("".join, span_texts), pa.string())

    return unescape_control_tokens(concat_spans(formatted_text, spans))


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Compute digests from the formatted output alone, to verify that the template preserves turns and loss masks.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the output of ``extract_loss_text``. Returns one row per
    conversation. SHA-256 cannot be parallelized, so the parts of a long conversation are hashed sequentially.
    """
    single_part_digests = _extract_part_contents(
        conversations.where(F.col("n_parts") == 1)
    ).select(
        *_PATH_KEYS,
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for key, parts in groupby(rows, itemgetter(*_PATH_KEYS)):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_PATH_KEYS, key, strict=True)) | _hash_parts(parts)], schema
            )

    multipart_df = _extract_part_contents(
        conversations.where(F.col("n_parts") > 1)
    ).repartition(*_PATH_KEYS)
    return single_part_digests.union(
        multipart_df.sortWithinPartitions(*_PATH_KEYS, "part").mapInArrow(
            hash_conversations, single_part_digests.schema
        )
    )


def _extract_part_contents(conversations: DataFrame) -> DataFrame:
    """Extract each part's turns as plain ``lines``, its ``loss`` text, and its turn and character counts."""
    parsed_df = conversations.select(
        *_PATH_KEYS,
        "part",
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    count_cols = {
        "n_turns": F.size("turns").cast("bigint"),
        "loss_chars": F.length("loss").cast("bigint"),
    }
    return parsed_df.withColumns({"lines": F.array_join(lines, ""), **count_cols}).drop(
        "turns"
    )


def _hash_parts(parts: Iterator[dict]) -> dict:
    totals, turns_hash, loss_hash = (
        dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0),
        sha256(),
        sha256(),
    )
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _format_whole(
    contents: DataFrame, positions: DataFrame, trained_role: str
) -> DataFrame:
    formatted_df = _apply_chat_template(
        _join_paths_by_tree(contents, positions), _PATH_KEYS, trained_role
    )
    return formatted_df.withColumns({"part": F.lit(0), "n_parts": F.lit(1)})


def _format_in_parts(
    contents: DataFrame, positions: DataFrame, trained_role: str, messages_per_part: int
) -> DataFrame:
    positions = positions.withColumn(
        "part", F.floor(F.col("position") / messages_per_part).cast("int")
    )
    part_counts = materialize(
        positions.groupBy(*_PATH_KEYS).agg((F.max("part") + 1).alias("n_parts"))
    )
    turns = lookup_join(
        lookup_join(positions, part_counts, _PATH_KEYS, "inner"),
        contents,
        _MESSAGE_KEYS,
        "inner",
    )
    return _apply_chat_template(turns, [*_PATH_KEYS, "part", "n_parts"], trained_role)


def _join_paths_by_tree(contents: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each message once per path containing it. Joining on ``tree_id`` alone keeps a path in one partition."""
    by_message = positions.groupBy(*_MESSAGE_KEYS).agg(
        F.collect_list(F.struct(*_POSITION_COLUMNS)).alias("places")
    )
    by_tree = by_message.groupBy("tree_id").agg(
        F.map_from_entries(F.collect_list(F.struct("message_id", "places"))).alias(
            "places"
        )
    )
    return contents.join(by_tree, "tree_id").select(
        "*", F.inline(F.col("places")[F.col("message_id")])
    )


def _apply_chat_template(
    turns: DataFrame, key_cols: list[str], trained_role: str
) -> DataFrame:
    group_cols = [*key_cols, "branch_score"]
    order_cols = ["position", "role", "text"]
    header = F.concat(
        F.lit(TURN_START), escape_control_tokens(F.col("role")), F.lit(TEXT_START)
    )
    body = escape_control_tokens(F.col("text"))
    turns = turns.select(
        *group_cols,
        *order_cols,
        F.length(header).alias("head_length"),
        F.length(body).alias("length"),
    )

    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail_length = F.col("length") + len(TURN_END)
    body_start = (
        F.sum(F.col("head_length") + tail_length).over(running_window) - tail_length
    )
    turns = turns.withColumns(
        {"start": body_start, "turn": F.concat(header, body, F.lit(TURN_END))}
    )
    loss_span = F.when(F.col("role") == trained_role, F.struct("start", "length"))
    return turns.groupBy(*group_cols).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "turn")))["turn"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
