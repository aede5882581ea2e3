"""Parse conversation turns from JSON records with varying layouts.

A record's schema *fingerprint* is a hash of its set of field paths, such as ``messages[].role``.
It does not depend on values, key order or list lengths. Each fingerprint is resolved to a
declarative :class:`Layout`, which is cached for later records with the same fingerprint. Paths
that the layout does not read are reported to prevent silent data loss.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stallwise.llm.frames import Columns, map_batches, text_slices

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Record- and turn-level metadata keys. Dropping them loses no conversation content.
METADATA_KEYS = frozenset(
    (
        "id",
        "name",
        "type",
        "source",
        "category",
        "lang",
        "language",
        "meta",
        "metadata",
        "tags",
    )
)

# Aliases for the canonical user and assistant roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
}

_ARRAY_WILDCARD = "[]"
_RECORD_BATCH_BYTES = 4 << 20
_MAX_CACHED_FINGERPRINTS = 100_000
_PARSED_FIELDS = {
    "fingerprint": "string",
    "layout": "string",
    "turns": TURNS_SCHEMA,
    "unread": "array<string>",
    "problem": "string",
}


@dataclass(frozen=True)
class TurnSpec:
    """A rule that extracts one turn per value at the path ``each``, or one per record if unset.

    The role is either the constant ``role`` or the value at ``role_at``. The text is the non-empty
    values at the ``text_at`` paths, joined by a blank line. Unless the turn is ``optional``, the
    record must contain the role path (if set) and the first text path.
    """

    text_at: Sequence[str]
    role: str = ""
    role_at: str = ""
    each: str = ""
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the paths a record must contain to match this spec."""
        required = (
            () if self.optional else filter(None, (self.role_at, self.text_at[0]))
        )
        return {f"{self.each}.{path}".lstrip(".") for path in required}

    def paths(self) -> set[str]:
        """Return all paths this spec reads."""
        return {
            f"{self.each}.{path}".lstrip(".")
            for path in (self.role_at, *self.text_at)
            if path
        }

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn. Null or missing values become empty strings."""
        for item in _values_at(record, self.each):
            texts = [value for path in self.text_at for value in _values_at(item, path)]
            roles = _values_at(item, self.role_at) if self.role_at else [self.role]
            if not self.optional or any(text is not None for text in texts):
                yield "".join(map(_as_text, roles)), "\n\n".join(
                    filter(None, map(_as_text, texts))
                )


@dataclass(frozen=True)
class Layout:
    """A named mapping from a record to turns; ``roles`` maps role aliases to canonical names."""

    name: str
    turns: Sequence[TurnSpec]
    roles: Mapping[str, str] = field(default_factory=lambda: ROLE_ALIASES)

    def required_paths(self) -> set[str]:
        """Return the paths a record must contain to match this layout."""
        return set().union(*(spec.required_paths() for spec in self.turns))

    def unread(self, paths: set[str]) -> list[str]:
        """Return the sorted subset of ``paths`` that this layout does not read."""
        return sorted(paths.difference(*(spec.paths() for spec in self.turns)))

    def read(self, record: Any) -> list[tuple[str, str]]:
        """Extract the record's turns and normalize their roles."""
        raw_turns = (turn for spec in self.turns for turn in spec.read(record))
        return [(self.roles.get(role, role), text) for role, text in raw_turns]


_SYSTEM_TURN = TurnSpec(["system"], "system", optional=True)


def _question_answer_specs(question_path: str, answer_path: str) -> list[TurnSpec]:
    return [
        _SYSTEM_TURN,
        TurnSpec([question_path, "input", "context"], "user"),
        TurnSpec([answer_path], "assistant"),
    ]


LAYOUTS = (
    Layout(
        "message_parts",
        [
            _SYSTEM_TURN,
            TurnSpec(["content[].text", "content"], role_at="role", each="messages[]"),
        ],
    ),
    Layout(
        "messages",
        [_SYSTEM_TURN, TurnSpec(["content"], role_at="role", each="messages[]")],
    ),
    Layout(
        "from_value",
        [_SYSTEM_TURN, TurnSpec(["value"], role_at="from", each="conversations[]")],
    ),
    Layout("contents", [TurnSpec(["parts[].text"], role_at="role", each="contents[]")]),
    Layout("instruction", _question_answer_specs("instruction", "output")),
    Layout("instruction_response", _question_answer_specs("instruction", "response")),
    Layout("completion", _question_answer_specs("prompt", "completion")),
    Layout("response", _question_answer_specs("prompt", "response")),
    Layout("question", _question_answer_specs("question", "answer")),
    Layout("single_turn", [TurnSpec(["text"], role_at="role")]),
    Layout("canonical", [TurnSpec(["text"], role_at="role", each="turns[]")], roles={}),
)


def field_paths(record: Any, skip_empty: bool = False) -> set[str]:
    """Return the paths to a parsed record's scalars, optionally skipping null and empty ones."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack += ((path + _ARRAY_WILDCARD, child) for child in value)
        elif not skip_empty or value not in (None, ""):
            paths.add(path.removeprefix("."))
    return paths


def fingerprint(paths: set[str]) -> str:
    """Hash a set of paths to a 16-character hex digest."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse rows of ``conv_id``, ``part`` and a JSON ``record`` into turns, without a shuffle.

    A long conversation may span several records, ordered by ``part``. Each output row has both
    keys, the ``fingerprint``, the ``layout`` name and the ``turns``. If several layouts match, the
    one with the most required paths is used, with ties going to the first listed.

    ``unread`` lists the paths to values that the layout did not read. If any fall outside
    ``METADATA_KEYS`` (tool calls or images, for example), ``problem`` is set. It is also set for
    records that match no layout; these have a null layout and turns, and can be counted by
    fingerprint. Null records and invalid JSON additionally have a null fingerprint.

    Long records are not truncated, rows are not deduplicated, null keys are passed through, and
    other columns are ignored.
    """
    by_specificity = sorted(layouts, key=lambda layout: -len(layout.required_paths()))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        layout_cache: dict[str, Layout | None] = {}
        for batch in batches:
            for row_slice in text_slices(batch["record"], _RECORD_BATCH_BYTES):
                if len(layout_cache) > _MAX_CACHED_FINGERPRINTS:
                    layout_cache.clear()
                parsed = [
                    _parse_record(text, by_specificity, layout_cache)
                    for text in batch["record"][row_slice].to_pylist()
                ]
                keys = {name: batch[name][row_slice] for name in ("conv_id", "part")}
                yield keys | dict(zip(_PARSED_FIELDS, map(list, zip(*parsed))))

    input_df = records.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(part) AS part",
        "nvl(record, '') AS record",
    )
    schema = ", ".join(
        ["conv_id long", "part long", *map(" ".join, _PARSED_FIELDS.items())]
    )
    return map_batches(input_df, parse_batches, schema)


def _parse_record(
    text: str, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(text, parse_int=str, parse_float=str, parse_constant=str)
    except (ValueError, RecursionError):
        return None, None, None, [], "not JSON"
    paths = field_paths(record)
    key = fingerprint(paths)
    if key not in layout_cache:
        layout_cache[key] = next(
            (layout for layout in layouts if layout.required_paths() <= paths), None
        )
    layout = layout_cache[key]
    if layout is None:
        return key, None, None, list(map(_as_text, sorted(paths))), "unknown layout"
    unread = layout.unread(paths) and list(
        map(_as_text, layout.unread(field_paths(record, True)))
    )
    unread_content = [
        path for path in unread if METADATA_KEYS.isdisjoint(_outer_keys(path, layout))
    ]
    problem = f"unread content: {', '.join(unread_content)}" if unread_content else None
    return key, layout.name, layout.read(record), unread, problem


def _outer_keys(path: str, layout: Layout) -> Iterator[str]:
    """Yield the keys in ``path`` directly under the root or an object the layout reads from."""
    for layout_path in (path for spec in layout.turns for path in spec.paths()):
        for prefix_end in (0, *(dot.end() for dot in re.finditer(r"\.", layout_path))):
            if path.startswith(layout_path[:prefix_end]):
                yield re.split(r"[.\[]", path[prefix_end:])[0]


def _values_at(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in filter(
        None, path.replace(_ARRAY_WILDCARD, f".{_ARRAY_WILDCARD}").split(".")
    ):
        if segment == _ARRAY_WILDCARD:
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _as_text(value: Any) -> str:
    """Convert a scalar to text. Unpaired surrogates, which JSON allows, become ``?``."""
    if isinstance(value, str):
        return value if value.isascii() else value.encode(errors="replace").decode()
    return json.dumps(value) if isinstance(value, bool) else ""
