"""Chat training text from dialogues, once from the perspective of each participant.

In a participant's perspective the own turns are those of the assistant and are trained on; the others
are users, told apart by name.  A dialogue is returned turn by turn, so one of any length is spread
over all tasks; its turns in order, put together, are the training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unnamed"


def without_marks(text: Column) -> Column:
    """The text with spaces inside turn marks such as ``<|im_end|>``, so that no speaker can end a turn or begin another's."""
    return F.regexp_replace(text, r"<\|(\w*)\|>", "<| $1 |>")


def rotate_perspectives(turns: DataFrame, dialogue_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row per dialogue, participant and turn.

    Columns: the dialogue, ``perspective`` (the participant), the turn, ``message_role`` (assistant, user or
    system), ``name`` (of a user), ``rendered`` (the turn as training text), ``mask_start`` and ``mask_length``
    (the characters of it to train on; length 0 for turns of others).

    Speakers named ``system`` instruct all and have no perspective.  A null speaker takes part as
    ``unnamed``, a null text is empty, a null dialogue id is a dialogue of its own.  Repeated turns stay
    repeated.  A dialogue of only system turns, like an empty table, gives no rows.
    Turn marks inside a text or name are written with spaces, so they mark nothing.
    """
    said = turns.select(F.col(dialogue_col).alias("dialogue"), F.col(turn_col).alias("turn_number"),
                        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNNAMED)).alias("speaker"),
                        without_marks(F.coalesce(F.col(text_col), F.lit(""))).alias("said"))
    people = (said.where(F.col("speaker") != SYSTEM).select(F.col("dialogue").alias("of"), F.col("speaker").alias("perspective"))
              .distinct())
    role = (F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user"))
    name = F.when(F.col("message_role") == "user", F.col("speaker"))
    head = F.concat(F.lit("<|im_start|>"), F.col("message_role"), F.coalesce(F.concat(F.lit(" name="), F.regexp_replace(without_marks(F.col("name")), r"\s+", " ")), F.lit("")), F.lit("\n"))
    own = F.col("message_role") == "assistant"
    return (said.join(people, F.col("dialogue").eqNullSafe(F.col("of")))
            .withColumn("message_role", role).withColumn("name", name).withColumn("head", head)
            .select(F.col("dialogue").alias(dialogue_col), "perspective", F.col("turn_number").alias(turn_col), "message_role", "name",
                    F.concat("head", "said", F.lit("<|im_end|>\n")).alias("rendered"),
                    F.when(own, F.length("head")).otherwise(0).cast("long").alias("mask_start"),
                    F.when(own, F.length("said") + F.length(F.lit("<|im_end|>"))).otherwise(0).cast("long").alias("mask_length")))
