"""Multi-party dialogues as chat training text, once from every speaker's side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from colsift.llm.ordering import ranked

#: Roles that set the scene and are no speakers.
SCENE_ROLES = ("system",)
#: Messages in one row of output; a longer dialogue goes on in further parts.
PART_MESSAGES = 1000


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """Render every conversation once for each of its speakers.

    From a speaker's side its own messages are the assistant's and everyone
    else's are those of users with their names; system messages stay as they
    are. Returns ``conv_id``, ``speaker``, ``part``, ``n_messages``, ``text`` and
    ``trained``: the stretches of the text (``start``, ``length`` in characters)
    to learn from, which are the speaker's own words with their end marks.

    A conversation of over 1,000 messages goes on in parts 1, 2, ... whose texts
    follow each other, so no task holds more than that of a dialogue, however
    long. Messages are ordered by turn, then speaker and text; repeated rows
    are repeated messages. Null texts are empty messages, messages without a
    speaker come from an unnamed user, and rows without a conversation id form
    one conversation. One without speakers gives no rows. Marks of the format
    inside a message are broken up, so a text can't pose as another speaker.
    """
    rows = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                           F.col(speaker).alias("from"), F.coalesce(F.col(text), F.lit("")).alias("said"))
    rows = ranked(rows, "conv_id", ["turn", "from", "said"], "nth")
    speakers = rows.select(F.col("conv_id").alias("of"), F.col("from").alias("speaker")).where(
        ~F.col("speaker").isin(*SCENE_ROLES)).distinct()
    sides = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    own = F.coalesce(F.col("from") == F.col("speaker"), F.lit(False))
    name = F.concat(F.lit("user name="), F.regexp_replace("from", r"[^\p{L}\p{N}_.-]", "_"))
    header = F.when(own, "assistant").when(F.col("from").isin(*SCENE_ROLES), F.col("from")).otherwise(
        F.coalesce(name, F.lit("user")))
    head = F.concat(F.lit("<|im_start|>"), header, F.lit("\n"))
    body = F.concat(F.replace("said", F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>"))
    message = F.struct("nth", F.concat(head, body, F.lit("\n")).alias("shown"), F.length(head).alias("skip"),
                       F.length(body).alias("length"), own.alias("own"))
    dialogues = sides.groupBy("conv_id", "speaker", F.floor(F.col("nth") / PART_MESSAGES).alias("part")).agg(
        F.sort_array(F.collect_list(message)).alias("messages"))

    spans = F.expr("""
        aggregate(messages,
            named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, length: int>>)),
            (done, m) -> named_struct(
                'at', done.at + length(m.shown),
                'spans', if(m.own, array_append(done.spans, named_struct('start', done.at + m.skip, 'length', m.length)),
                            done.spans)),
            done -> done.spans)""")
    return dialogues.select("conv_id", "speaker", "part", F.size("messages").alias("n_messages"),
                            F.array_join("messages.shown", "").alias("text"), spans.alias("trained"))
