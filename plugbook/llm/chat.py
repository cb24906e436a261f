"""Parse plain-text transcripts into chat turns, inferring roles with a hidden Markov model (HMM)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.llm.arrays import decoded, slice_batches
from plugbook.llm.expressions import to_utf8_bytes
from plugbook.llm.tasks import map_batches

ROLES = ("system", "user", "assistant")
# Label for a line that continues the current turn.
CONTINUED = "continued"
# Common speaker names for each role.
ROLE_ALIASES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "me", "q", "question"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "a", "answer"),
}
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
_SPEAKER_MARKER_PATTERN = re.compile(
    rf"\s*(?:#+ ?{_SPEAKER_NAME_PATTERN}:|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|\[{_SPEAKER_NAME_PATTERN}\]:?|<{_SPEAKER_NAME_PATTERN}>|{_SPEAKER_NAME_PATTERN}:(?!\S)) ?"
)
_KNOWN_SPEAKERS = {
    name: 1 + ROLES.index(role)
    for role, names in ROLE_ALIASES.items()
    for name in names
}
_NO_MARKER, _FIRST_NAME, _SECOND_NAME = 0, 4, 5
# Cardinality of each line feature: speaker marker, preceding blank line, length and last character.
_FEATURE_SIZES = (6, 3, 12, 4)
_SMOOTHING = 0.5
_MESSAGES_SCHEMA = "array<struct<role: string, content: string>>"


class TranscriptModel(NamedTuple):
    # Log probabilities. The transition matrix has an extra row for the start state.
    transitions: np.ndarray
    emissions: list[np.ndarray]

    def viterbi(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence for the per-line `features`. Ties go to the lower state."""
        emission_scores = sum(
            table[:, column] for table, column in zip(self.emissions, features.T)
        ).T
        best_scores = self.transitions[_START_STATE] + emission_scores[0]
        backpointers = np.empty((len(emission_scores), _NUM_STATES), np.int8)
        for line in range(1, len(emission_scores)):
            path_scores = best_scores[:, None] + self.transitions[:_START_STATE]
            backpointers[line], best_scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[line],
            )
        states = [int(best_scores.argmax())]
        for line in range(len(emission_scores) - 1, 0, -1):
            states.append(int(backpointers[line, states[-1]]))
        return states[::-1]


class _ParsedLine(NamedTuple):
    number: int
    # Offset of the text that follows the speaker marker.
    content_start: int
    features: tuple[int, ...]


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in `labelled` transcripts (`transcript`, `labels`).

    `labels` has one entry per line: the role if the line starts a turn, and `CONTINUED` otherwise.
    Turns with any other label, including null, are skipped, as are null transcripts. Rows are not
    deduplicated. The count tables have a fixed size. They include a prior that a known speaker name
    starts a turn of its role, so a model fitted on empty input still follows explicit markers.
    """
    inputs = labelled.select(to_utf8_bytes("transcript").alias("transcript"), "labels")
    partial_counts = map_batches(
        inputs, _count_features, "table int, state int, value int, lines long"
    )
    tables = [
        np.full((_NUM_STATES + 1, _NUM_STATES), _SMOOTHING),
        *(np.full((_NUM_STATES, n), _SMOOTHING) for n in _FEATURE_SIZES),
    ]
    for role in range(len(ROLES)):
        tables[1][2 * role, 1 + role] += 10
        tables[1][2 * role + 1, _NO_MARKER] += 10
    for table, state, value, line_count in (
        partial_counts.groupBy("table", "state", "value").sum("lines").collect()
    ):
        tables[table][state, value] += line_count
    # A continuation state is only reachable from itself or from the state that starts its turn.
    for state in range(1, _NUM_STATES, 2):
        tables[0][
            [
                other
                for other in range(_NUM_STATES + 1)
                if other not in (state - 1, state)
            ],
            state,
        ] = 0
    with np.errstate(divide="ignore"):
        transitions, *emissions = (
            np.log(table / table.sum(axis=1, keepdims=True)) for table in tables
        )
    return TranscriptModel(transitions, emissions)


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel, keys: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Split each of the `transcripts` (`keys`, `transcript`) into turns and render them as ChatML.

    A line's hidden state encodes its role and whether it starts a turn, so a turn with no marker, or
    with only a person's name, still gets a role from its position and line features. A prefix such
    as "Step 1:" that is not one of the transcript's speakers is treated as ordinary text. Only the
    speaker marker on a turn's first line and whitespace around the turn are stripped. No shuffle is needed.

    Returns `keys`, `messages` (`role`, `content`), `n_turns` and the rendered `text`. Null or blank
    transcripts produce no turns and empty text, and long ones are not truncated. Null keys are preserved,
    duplicate rows get the same result, other columns are ignored, and empty input produces empty output.
    """
    inputs = transcripts.select(
        F.struct(*keys).alias("keys"), to_utf8_bytes("transcript").alias("transcript")
    )
    schema = inputs.select(
        "keys", F.lit(None).cast(_MESSAGES_SCHEMA).alias("messages")
    ).schema
    parsed = map_batches(inputs, partial(_parse_transcripts, model), schema)
    n_turns = F.size("messages").cast("long").alias("n_turns")
    return parsed.select(
        "keys.*", "messages", n_turns, render_chatml(F.col("messages")).alias("text")
    )


def render_chatml(messages: Column) -> Column:
    """Render `messages` as ChatML, escaping delimiters in the content to prevent turn injection."""

    def render_turn(message: Column) -> Column:
        content = F.replace(message["content"], F.lit("<|im_"), F.lit("< |im_"))
        return F.concat(
            F.lit(TURN_START),
            message["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(messages, render_turn), "")


def _identify_speakers(names: Sequence[str | None]) -> dict[str, int]:
    """Select the speakers among the per-line `names` and map each to its marker feature value.

    Each role has one speaker: its most frequent alias, with ties broken by first appearance. If the
    user or assistant has no alias, an unknown name can be used instead, provided it recurs or appears
    before any known user or assistant speaker. Such speakers are distinguished by order of appearance.
    """
    name_counts = Counter(filter(None, names))
    ranked = [name for name, _ in name_counts.most_common()]
    by_role = {
        _KNOWN_SPEAKERS[name]: name
        for name in reversed(ranked)
        if name in _KNOWN_SPEAKERS
    }
    known_participants = [
        by_role[marker_id]
        for marker_id in (_KNOWN_SPEAKERS["user"], _KNOWN_SPEAKERS["assistant"])
        if marker_id in by_role
    ]
    leading_names = set(
        takewhile(lambda name: name not in known_participants, name_counts)
    )
    candidates = [
        name
        for name in ranked
        if name not in _KNOWN_SPEAKERS
        and (name_counts[name] > 1 or name in leading_names)
    ]
    fallback_speakers = (
        name
        for name in name_counts
        if name in candidates[: 2 - len(known_participants)]
    )
    fallback_marker_ids = (
        (_SECOND_NAME,)
        if _KNOWN_SPEAKERS["user"] in by_role
        else (_FIRST_NAME, _SECOND_NAME)
    )
    return {name: marker_id for marker_id, name in by_role.items()} | dict(
        zip(fallback_speakers, fallback_marker_ids)
    )


def _extract_line_features(lines: Sequence[str]) -> list[_ParsedLine]:
    """Extract the features of each non-blank line."""
    markers = [_SPEAKER_MARKER_PATTERN.match(line) for line in lines]
    names = [marker[marker.lastindex].lower() if marker else None for marker in markers]
    speakers = _identify_speakers(names)
    has_blank_lines = any(not line.strip() for line in lines[1:-1])

    parsed_lines = []
    for line_number, (line, marker, name) in enumerate(zip(lines, markers, names)):
        if text := line.rstrip():
            marker_id = speakers.get(name, _NO_MARKER)
            blank_before = (
                (line_number == 0 or not lines[line_number - 1].strip())
                if has_blank_lines
                else 2
            )
            length_bucket = min(len(text).bit_length(), _FEATURE_SIZES[2] - 1)
            last_char_class = ".?:".find(text[-1]) + 1
            parsed_lines.append(
                _ParsedLine(
                    line_number,
                    marker.end() if name in speakers else 0,
                    (marker_id, int(blank_before), length_bucket, last_char_class),
                )
            )
    return parsed_lines


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in slice_batches(batches, "transcript"):
        for transcript, labels in zip(
            decoded(batch["transcript"]), batch["labels"].to_pylist()
        ):
            labels, prev_state = labels or [], _START_STATE
            for line in _extract_line_features(transcript.split("\n")):
                label = labels[line.number] if line.number < len(labels) else None
                is_continuation = label == CONTINUED and prev_state not in (
                    None,
                    _START_STATE,
                )
                state = (
                    2 * ROLES.index(label)
                    if label in ROLES
                    else prev_state | 1 if is_continuation else None
                )
                if state is not None:
                    counts.update(
                        (table, state, value)
                        for table, value in enumerate(line.features, 1)
                    )
                    if prev_state is not None:
                        counts[0, prev_state, state] += 1
                prev_state = state
    if counts:
        key_columns = {
            name: pa.array(values, pa.int32())
            for name, values in zip(("table", "state", "value"), zip(*counts))
        }
        yield pa.record_batch(
            key_columns | {"lines": pa.array(counts.values(), pa.int64())}
        )


def _decode_messages(model: TranscriptModel, transcript: str) -> list[tuple[str, str]]:
    lines = transcript.split("\n")
    parsed_lines = _extract_line_features(lines)
    states = (
        model.viterbi(np.array([line.features for line in parsed_lines]))
        if parsed_lines
        else []
    )
    turn_starts = [
        (line, ROLES[state // 2])
        for line, state in zip(parsed_lines, states)
        if state % 2 == 0
    ]
    turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(lines)]
    return [
        (
            role,
            "\n".join(lines[line.number : end])[line.content_start :]
            .replace("\r\n", "\n")
            .strip(),
        )
        for (line, role), end in zip(turn_starts, turn_ends)
    ]


def _parse_transcripts(
    model: TranscriptModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    data_type = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))
    for batch in slice_batches(batches, "transcript"):
        messages = [
            _decode_messages(model, transcript)
            for transcript in decoded(batch["transcript"])
        ]
        yield pa.record_batch(
            {"keys": batch["keys"], "messages": pa.array(messages, data_type)}
        )
