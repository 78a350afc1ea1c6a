"""Round-trip audit that formatted examples contain every turn and train on every reply."""

import hashlib
import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.chat import parse_turns, trained_text
from forgepulse.llm.tasks import Batches, map_slices, group_consecutive_rows

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each conversation's turns and of its training targets.

    Turns are parsed from the complete example and hashed as role and text, each followed by a
    newline. `formatted_chars` is summed over all examples. Hashing is sequential, so a
    conversation's rows stream through one task, but they need not all fit in memory.
    """
    turns = F.when(F.col("is_complete"), parse_turns(F.col("text"))).otherwise(
        F.array()
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = examples.withColumn("turns", turns).select(
        "conv_id",
        "example",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        trained_text().alias("trained"),
        F.length("text").alias("chars"),
    )
    ordered = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example", "part"
    )
    return map_slices(ordered, _digest_batches, DIGEST_SCHEMA)


def _digest_batches(batches: Batches) -> Iterator[list]:
    for digests in itertools.batched(
        map(_digest_conversation, group_consecutive_rows(batches, ["conv_id"])), 1000
    ):
        yield list(zip(*digests))


def _digest_conversation(pieces: Batches) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = chars = 0
    for batch in pieces:
        for row in batch.to_pylist():
            turns_hash.update(row["turns"].encode())
            loss_hash.update(row["trained"].encode())
            n_turns += row["n_turns"]
            loss_chars += len(row["trained"])
            chars += row["chars"]
    return (
        row["conv_id"],
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        chars,
    )
