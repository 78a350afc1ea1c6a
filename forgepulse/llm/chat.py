r"""Build one training example per assistant reply, with all earlier turns as context.

A turn is formatted as `### Assistant: text</turn>` plus a newline. In roles and texts, each `\`,
`#` and `<` is backslash-escaped, as are the `/` of `</` and any `:` in a role. This prevents text
from containing or injecting a template delimiter, and unescaping restores the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.rows import with_position
from forgepulse.operators.skew import lookup_join, skew_join
from forgepulse.storage import materialize

TRAINED_ROLE = "assistant"
# Chat template: headings for the standard roles, and delimiters around each heading and text.
HEADINGS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
OTHER_ROLE_PREFIX = "Role "
TURN_START, TEXT_START, TURN_END = "### ", ": ", "</turn>\n"


def expand_replies(
    conversations: DataFrame, keep_unanswered: bool = False, turns_per_part: int = 256
) -> DataFrame:
    """Build one example per assistant turn: the conversation so far, with loss on that reply only.

    `example` is the number of turns in the example. The loss mask covers the zero-based code point
    range `[loss_start, loss_end)` of `text`. An example is normally one row, but is split into one
    row per `turns_per_part` turns so that no row or task has to hold a huge conversation. The
    texts concatenate in `part` order, and all parts but the last have an empty mask.
    `is_complete` flags an example that contains the whole conversation. With `keep_unanswered`, a
    conversation that does not end with a reply also gets a complete example, with an empty mask.

    Turns are ordered by `turn` (nulls first), role and text. Duplicate rows are separate turns.
    A null role or text is treated as empty, rows with a null `conv_id` are dropped, and other
    columns are ignored.
    """
    parts = materialize(_format_parts(conversations, turns_per_part))
    turns = parts.select("*", F.posexplode("turns").alias("index", "turn"))
    is_reply = F.col("turn.is_reply")
    example = F.col("part") * turns_per_part + F.col("index") + 1
    is_complete = example == F.col("total")
    turn_lengths = F.slice("turns.length", 1, F.col("index") + 1)
    prefix_length = F.aggregate(turn_lengths, F.lit(0), lambda acc, x: acc + x)
    loss_end = F.when(is_reply, prefix_length - len(TURN_END)).otherwise(0)
    targets = turns.where(is_reply | (is_complete & F.lit(keep_unanswered))).select(
        "conv_id",
        example.alias("example"),
        is_complete.alias("is_complete"),
        "part",
        F.left("text", prefix_length).alias("text"),
        F.when(is_reply, loss_end - F.col("turn.text_length"))
        .otherwise(0)
        .alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    multipart_targets = targets.where("part > 0").select(
        "conv_id", "example", "is_complete", F.col("part").alias("own_part")
    )
    context = skew_join(
        multipart_targets, parts.select("conv_id", "part", "text"), ["conv_id"]
    )
    context = context.where("part < own_part").drop("own_part")
    context = context.withColumns({"loss_start": F.lit(0), "loss_end": F.lit(0)})
    return targets.unionByName(context)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        heading = F.regexp_extract(turn, rf"(?s)^{TURN_START}((?:[^\\:]++|\\.)*+)", 1)
        custom_role = unescape(F.substr(heading, F.lit(len(OTHER_ROLE_PREFIX) + 1)))
        role = _map_values(
            heading, {title: role for role, title in HEADINGS.items()}, custom_role
        )
        text = F.substr(turn, F.length(heading) + len(TURN_START + TEXT_START) + 1)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def trained_text() -> Column:
    """Return the unescaped text covered by an example row's loss mask."""
    start = F.col("loss_start")
    return unescape(F.substr(F.col("text"), start + 1, F.col("loss_end") - start))


def escape(text: Column, also: str = "") -> Column:
    return F.regexp_replace(text, rf"[\\#<{also}]|(?<=<)/", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _number_turns(conversations: DataFrame) -> DataFrame:
    """Add the per-conversation turn index (`number`) and count (`total`) with a skew-safe sort."""
    message_cols = (
        F.ifnull(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = conversations.select("conv_id", "turn", *message_cols).where(
        F.col("conv_id").isNotNull()
    )
    turns = with_position(turns, turns.columns)
    conv_stats = turns.groupBy("conv_id").agg(F.min("position"), F.count("*"))
    turns = lookup_join(
        turns, materialize(conv_stats.toDF("conv_id", "first", "total")), ["conv_id"]
    )
    return turns.withColumn("number", F.col("position") - F.col("first"))


def _format_parts(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts, each with formatted `text` and turn metadata in `turns`."""
    role, text = F.col("role"), escape(F.col("text"))
    heading = _map_values(
        role, HEADINGS, F.concat(F.lit(OTHER_ROLE_PREFIX), escape(role, also=":"))
    )
    formatted = F.concat(
        F.lit(TURN_START), heading, F.lit(TEXT_START), text, F.lit(TURN_END)
    )
    metadata = F.struct(
        (role == TRAINED_ROLE).alias("is_reply"),
        F.length(formatted).alias("length"),
        F.length(text).alias("text_length"),
    )
    turn = F.struct("number", formatted.alias("formatted"), metadata.alias("measures"))
    return (
        _number_turns(conversations)
        .groupBy(
            "conv_id", F.floor(F.col("number") / turns_per_part).alias("part"), "total"
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("text", F.array_join("turns.formatted", ""))
        .withColumn("turns", F.col("turns.measures"))
    )


def _map_values(value: Column, mapping: dict[str, str], default: Column) -> Column:
    return F.coalesce(
        *(F.when(value == old, new) for old, new in mapping.items()), default
    )
