"""Conversations as training text, with a mask of the parts to learn from.

A declarative template says how turns are marked, which role may follow which
and whose words count for the loss. A finite-state machine over the roles
checks the order of the turns. Marks inside texts are escaped so that the
formatted text can always be read back to exactly the turns it came from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The state before the first turn and the one after a turn out of order.
START, FAILED = "start", "failed"


@dataclass(frozen=True)
class Template:
    """How a conversation is written.

    A turn is ``mark``, its role, ``body``, its text and ``end``. Every mark
    begins with ``mark``'s two characters, which never occur in an escaped
    text. ``order`` maps a state and a role to the next state; a pair that is
    missing is out of order. Texts of ``learned`` roles carry the loss.
    """

    mark: str = "<|"
    body: str = "|>"
    end: str = "<|/|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            (START, "system"): "instructed",
            (START, "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    #: States in which a conversation may end.
    complete: tuple[str, ...] = ("answered",)


CHAT = Template()


def escape(text: Column) -> Column:
    """``text`` with a backslash before every backslash, ``|`` and ``>``: no mark is left in it."""
    return F.regexp_replace(text, r"([\\|>])", r"\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\([\\|>])", "$1")


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by number, NULL first; turns of one number by role and text, so
    the result doesn't depend on the order of the rows. Repeated rows are
    turns of their own. A NULL text or role counts as empty. Rows with a NULL
    ``conv_id`` form one conversation. Other columns are ignored.

    ``segments`` holds the pieces of the formatted text in order, each with
    its ``loss`` flag. ``end_state`` is where the template's machine stopped
    (``failed`` after a turn out of order), ``valid`` whether a conversation
    may end there. Conversations out of order are formatted too; filter on
    ``valid`` to leave them out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    steps = [x for (state, role), then in template.order.items() for x in (F.array(F.lit(state), F.lit(role)), F.lit(then))]
    follow = F.create_map(*steps)
    state = F.aggregate("turns", F.lit(START), lambda at, t: F.coalesce(F.element_at(follow, F.array(at, t["role"])), F.lit(FAILED)))

    def pieces(t: Column) -> Column:
        opened = F.concat(F.lit(template.mark), escape(t["role"]), F.lit(template.body))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(opened, F.lit(False)),
            piece(escape(t["text"]), t["role"].isin(*template.learned)),
            piece(F.lit(template.end), F.lit(False)),
        )

    return rows.select(
        "conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"), state.alias("end_state")
    ).withColumn("valid", F.col("end_state").isin(*template.complete))


def formatted_text(segments: Column | str = "segments") -> Column:
    """The whole text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str = "segments") -> Column:
    """The unescaped text under the loss mask, in order, with nothing between its parts."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (array of ``role`` and ``text``) that a formatted text was made of."""
    split = F.split(formatted, r"\Q" + template.end + r"\E")
    # Every turn closes with an end mark, so what follows the last one is empty.
    parts = F.slice(split, F.lit(1), F.size(split) - 1)
    after = lambda part: F.instr(part, template.body)
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(part.substr(F.lit(len(template.mark) + 1), after(part) - len(template.mark) - 1)).alias("role"),
            unescape(part.substr(after(part) + len(template.body), F.length(part))).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Each formatted conversation read back: turns and learned text as counts and SHA-256 digests."""
    text = F.col("formatted")
    rows = format_conversations(turns, template).withColumn("formatted", formatted_text())
    lines = F.transform(read_turns(text, template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.withColumn("learned", learned_text()).select(
        "conv_id",
        F.size(read_turns(text, template)).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
