"""Build training samples from a chat service's event log.

The log has the columns conv_id, turn, message_id, seq, kind, role and text. The first three form
the message key, and seq orders the events within a message:

- start creates the message and sets its role and any initial text;
- delta appends streamed text;
- edit replaces the text;
- regenerate discards the current text, and subsequent deltas form the new response;
- delete removes the message, unless a later start, edit or regenerate restores it.

Events are partitioned by conversation, and long conversations also by segments of turns. Each task
replays its sorted events as a stream, keeping only one message and one sample in memory at a time.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_rows
from footfall.llm.columns import sanitise_text

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
ASSISTANT = "assistant"
TURNS_PER_SEGMENT = 1024
SAMPLE_CHARS = 1 << 20

# Opening and closing delimiters by role. Other roles are rendered as [ROLE]name[TEXT]...[/ROLE].
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
_OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(delimiter for pair in TURN_DELIMITERS.values() for delimiter in pair),
    *_OTHER_ROLE_DELIMITERS,
)

_CONTROL_PATTERN = re.compile("({})".format("|".join(map(re.escape, CONTROL_STRINGS))))
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(delimiter[0])}\\*{re.escape(delimiter[1:])}"
        for delimiter in CONTROL_STRINGS
    )
)
_ROLES_BY_DELIMITER = {opening: role for role, (opening, _) in TURN_DELIMITERS.items()}
_LAST_SEGMENT = (1 << 63) - 1
_MESSAGE_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"
_SAMPLE_SCHEMA = (
    "conv_id long, part struct<stretch: long, piece: int>, n_turns int, text string,"
    " loss_spans array<struct<start: int, end: int>>"
)


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Replay the log into one row per non-deleted message: conv_id, turn, message_id, role, text.

    Events are deduplicated by seq within a message, keeping the first by kind, role and text, so
    redeliveries have no effect. Null text is treated as empty, unknown kinds are ignored, and a
    missing start event is implied. Null ids are valid keys and sort last.
    """
    return map_rows(
        _partition_and_sort(events, TURNS_PER_SEGMENT), _replay_events, _MESSAGE_SCHEMA
    )


def format_conversations(
    events: DataFrame,
    turns_per_segment: int = TURNS_PER_SEGMENT,
    sample_chars: int = SAMPLE_CHARS,
) -> DataFrame:
    """Render `reconstruct_messages` output as samples: conv_id, part, n_turns, text, loss_spans.

    A conversation produces one sample unless it crosses a multiple of `turns_per_segment` or
    exceeds `sample_chars`. It is then split at turn boundaries; concatenating the texts ordered by
    part restores the full conversation. Each loss span holds the start and end offsets, in code
    points, of one assistant message, excluding its delimiters.
    """
    return map_rows(
        _partition_and_sort(events, turns_per_segment),
        partial(_render_samples, sample_chars),
        _SAMPLE_SCHEMA,
    )


def escape(text: str) -> str:
    """Insert a backslash into every control string, including those that are already escaped."""
    return _ESCAPABLE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse `escape` by removing one backslash from each escaped control string."""
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def parse_turns(sample: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn of a rendered sample. Null roles become empty strings."""
    parts = _CONTROL_PATTERN.split(sample)
    for index in range(1, len(parts), 2):
        before, delimiter, after = parts[index - 1 : index + 2]
        if delimiter in _ROLES_BY_DELIMITER or delimiter == _OTHER_ROLE_DELIMITERS[1]:
            yield _ROLES_BY_DELIMITER.get(delimiter) or unescape(before), unescape(
                after
            )


def _partition_and_sort(events: DataFrame, turns_per_segment: int) -> DataFrame:
    id_columns = [
        F.col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    segment = F.coalesce(
        F.call_function("div", id_columns[1], F.lit(turns_per_segment)),
        F.lit(_LAST_SEGMENT),
    )
    segmented_df = events.select(
        segment.alias("stretch"),
        *id_columns,
        "kind",
        "role",
        sanitise_text().alias("text"),
    )
    sort_columns = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
    return segmented_df.repartition("conv_id", "stretch").sortWithinPartitions(
        *map(F.asc_nulls_last, sort_columns)
    )


def _replay_events(events: Iterable[dict]) -> Iterator[dict]:
    for _, message_events in groupby(
        events, itemgetter("conv_id", "turn", "message_id")
    ):
        role, text_chunks, is_deleted = None, [], False
        for _, same_seq_events in groupby(message_events, itemgetter("seq")):
            event = next(same_seq_events)
            role = role or event["role"]
            if event["kind"] == DELTA:
                text_chunks.append(event["text"])
            elif event["kind"] in (START, EDIT, REGENERATE):
                text_chunks, is_deleted = [event["text"]], False
            elif event["kind"] == DELETE:
                is_deleted = True
        if text_chunks and not is_deleted:
            yield event | {"role": role, "text": "".join(text_chunks)}


def _render_samples(sample_chars: int, events: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, segment), messages in groupby(
        _replay_events(events), itemgetter("conv_id", "stretch")
    ):
        for sample_index in count():
            sample = _next_sample(sample_chars, messages)
            if not sample["n_turns"]:
                break
            yield {
                "conv_id": conv_id,
                "part": {"stretch": segment, "piece": sample_index},
                **sample,
            }


def _next_sample(sample_chars: int, messages: Iterator[dict]) -> dict:
    turns, loss_spans, length = [], [], 0
    for message in messages:
        role = message["role"] or ""
        text = escape(message["text"])
        fallback_delimiters = (
            escape(role).join(_OTHER_ROLE_DELIMITERS[:2]),
            _OTHER_ROLE_DELIMITERS[2],
        )
        opening, closing = TURN_DELIMITERS.get(role, fallback_delimiters)
        if role == ASSISTANT:
            loss_spans.append(
                {
                    "start": length + len(opening),
                    "end": length + len(opening) + len(text),
                }
            )
        turns.append(f"{opening}{text}{closing}\n")
        length += len(turns[-1])
        if length >= sample_chars:
            break
    return {"n_turns": len(turns), "text": "".join(turns), "loss_spans": loss_spans}
