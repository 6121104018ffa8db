"""Format conversations for training from a declarative template, using only Spark expressions.

Each conversation is split into parts with a bounded number of turns, so a very long conversation is
spread across tasks. Each part also evaluates the template's finite-state machine from every state.
Only the resulting small transition tables are combined per conversation to validate turn order.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from trialmill.operators.joins import lookup_join, prepare_lookup_join
from trialmill.operators.running import with_running_total
from trialmill.storage.scratch import materialize, materialize_with_size

START_STATE = "start"

_REJECTED_STATE = 0


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    ``transitions`` maps each state to its allowed roles and their next states. A conversation is
    valid if it leads from ``start`` to one of the ``final_states``. The loss mask includes the text
    of ``trained_roles``, and also their ``closing`` if ``train_closing`` is set.

    Within a text, ``escape`` and each of the ``controls`` are replaced by ``escape`` and a digit.
    This escaping is reversible and prevents a text from injecting a turn.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            START_STATE: {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("asked", "answered")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = False

    def __post_init__(self) -> None:
        reserved = "".join([*self.controls, self.separator])
        if len(self.escape) != 1 or self.escape in reserved or len(self.controls) > 8:
            raise ValueError(
                "Need one escape character that is in none of at most 8 controls"
            )
        if re.search("[0-9]", reserved + self.escape) or not all(
            [*self.controls, self.separator]
        ):
            raise ValueError(
                "Controls, separator and escape cannot be empty or hold digits"
            )
        if not any(control in self.closing for control in self.controls):
            raise ValueError("The closing must hold one of the controls")
        for marker in (self.separator, self.closing):
            if any(marker.startswith(marker[i:]) for i in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it"
                )
        next_states = {
            state for allowed in self.transitions.values() for state in allowed.values()
        }
        if (
            not {START_STATE, *next_states, *self.final_states}
            <= self.transitions.keys()
        ):
            raise ValueError("Every state needs an entry in transitions")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_turns``, ``segments`` (each a ``text`` and a ``loss`` flag),
    ``formatted`` (the concatenated segments), and the conversation-level ``n_parts`` and ``valid``.
    Part 0 holds the turns numbered from 0 up to ``turns_per_part``, and so on. If null or duplicate
    turn numbers would make a part too large, that conversation's rows are renumbered from 0.

    No rows are dropped, even from invalid conversations. A null text or role is treated as empty,
    and null ids form one conversation. Null turns sort last. Rows with the same turn number,
    including duplicates, are ordered by role and text.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select("conv_id", turn.alias("turn"), role, text)
    parts = _assign_parts(normalized, turns_per_part).groupBy("conv_id", "part")

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    segments = flatten(transform("turns", lambda x: _build_segments(x, template)))
    rendered = parts.agg(sorted_turns.alias("turns")).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        segments.alias("segments"),
    )
    roles = sort_array(collect_list(struct("turn", "role")))["role"]
    validated = _validate_turn_order(parts.agg(roles.alias("roles")), template)
    # Most conversations are valid and have one part, so the lookup table only needs the rest.
    invalid_or_multipart = validated.filter(~col("valid") | (col("n_parts") > 1))
    return lookup_join(rendered, invalid_or_multipart, ["conv_id"], "left").select(
        *rendered.columns,
        concat_ws("", col("segments.text")).alias("formatted"),
        coalesce("n_parts", lit(1)).alias("n_parts"),
        coalesce("valid", lit(True)).alias("valid"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        body = substr(raw_turn, lit(len(template.opening) + 1))
        role = substring_index(body, template.separator, 1)
        text = substr(body, length(role) + len(template.separator) + 1)
        return struct(
            _unescape(role, template).alias("role"),
            _unescape(text, template).alias("text"),
        )

    raw_turns = split(formatted, re.sub(r"(\W)", r"\\\1", template.closing))
    return transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text included in the loss mask, concatenated in order and unescaped."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return _unescape(concat_ws("", loss_segments["text"]), template)


def compute_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash formatted conversations for comparison with their source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the output of ``extract_loss_text``. Partial SHA-256 digests cannot be
    merged, so unlike formatting, this requires each conversation's text to fit in a single value.
    """
    lines = transform(
        parse_turns(col("formatted"), template),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        "n_parts",
        "valid",
        lines.alias("lines"),
        extract_loss_text(col("segments"), template).alias("trained"),
        length("formatted").alias("chars"),
    )

    def hash_parts(text: Column) -> Column:
        # Hash single-part conversations before aggregating to avoid shuffling their text again.
        piece = (
            when(col("n_parts") == 1, sha2(text, 256)).otherwise(text).alias("piece")
        )
        joined = concat_ws("", sort_array(collect_list(struct("part", piece)))["piece"])
        return when(count("*") == 1, joined).otherwise(sha2(joined, 256))

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("lines")).alias("n_turns"),
        hash_parts(concat_ws("", "lines")).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        hash_parts(col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        bool_and("valid").alias("valid"),
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column that follows turn order, with at most ``turns_per_part`` rows each."""
    part = floor(col("turn") / turns_per_part)
    part_sizes = df.groupBy("conv_id", part).count()
    oversized_ids = (
        part_sizes.filter(col("count") > turns_per_part).select("conv_id").distinct()
    )
    oversized_ids, size = materialize_with_size(oversized_ids)
    if size:
        regular, oversized = (
            prepare_lookup_join(df, ["conv_id"], size, how)(oversized_ids)
            for how in ("anti", "semi")
        )
        df = regular.unionByName(_renumber_rows(oversized))
    return df.withColumn("part", part)


def _renumber_rows(df: DataFrame) -> DataFrame:
    """Renumber each conversation's rows from 0, using balanced range partitions that split ties."""
    sort_cols = ["turn", "role", "text", "copy"]
    # Row ids and partition ids are nondeterministic, so materialize them before use.
    with_ids = materialize(df.withColumn("copy", monotonically_increasing_id()))
    ranges = with_ids.repartitionByRange("conv_id", *sort_cols)
    ranges = materialize(ranges.withColumn("range_no", spark_partition_id()))
    numbered = with_running_total(
        ranges, "place", lit(1), ["conv_id"], "range_no", sort_cols
    )
    return numbered.select("conv_id", (col("place") - 1).alias("turn"), "role", "text")


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    *text_escapes, _ = role_escapes = _escape_codes(template)
    role = _apply_replacements(turn["role"], role_escapes)
    is_trained = turn["role"].isin(*template.trained_roles)
    segments = [
        (concat(lit(template.opening), role, lit(template.separator)), lit(False)),
        (_apply_replacements(turn["text"], text_escapes), is_trained),
        (lit(template.closing), is_trained & lit(template.train_closing)),
    ]
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _escape_codes(template: ChatTemplate) -> list[tuple[str, str]]:
    """Return ordered (literal, escape code) pairs. The last, the separator, is for roles only."""
    reserved = [template.escape, *template.controls, template.separator]
    return [
        (literal, f"{template.escape}{digit}") for digit, literal in enumerate(reserved)
    ]


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(text: Column, template: ChatTemplate) -> Column:
    return _apply_replacements(
        text, [(code, literal) for literal, code in reversed(_escape_codes(template))]
    )


def _validate_turn_order(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine on each part's ``roles`` from every state, then compose the results."""
    state_ids = {
        state: i for i, state in enumerate(template.transitions, _REJECTED_STATE + 1)
    }

    def apply_transition(state: Column, role: Column) -> Column:
        cases = [
            when(
                (state == state_ids[source]) & (role == allowed_role), state_ids[target]
            )
            for source, allowed in template.transitions.items()
            for allowed_role, target in allowed.items()
        ]
        return coalesce(*cases, lit(_REJECTED_STATE))

    states = sequence(lit(_REJECTED_STATE), lit(len(state_ids)))
    end_states = transform(
        states, lambda state: aggregate("roles", state, apply_transition)
    )
    tables = sort_array(collect_list(struct("part", end_states.alias("leads_to"))))
    final_state = aggregate(
        tables["leads_to"],
        lit(state_ids[START_STATE]),
        lambda state, table: table[state],
    )
    is_valid = final_state.isin(*(state_ids[state] for state in template.final_states))
    return parts.groupBy("conv_id").agg(
        count("*").alias("n_parts"), is_valid.alias("valid")
    )
