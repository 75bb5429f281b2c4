"""Normalize chat records from different JSON layouts into turns and render them for training.

A record's layout is detected by its *fingerprint*: a hash of its nested field paths. Layouts are
declarative, so supporting a new source only requires a new ``Layout``. All transformations are
built-in row-level expressions, so formatting needs no shuffle and runs entirely in the JVM.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    concat,
    flatten,
    lit,
    ltrim,
    map_entries,
    octet_length,
    parse_json,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from tardygrade.functions.literals import literal

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TURNS = "array<struct<role:string,text:string>>"
_MAX_PROFILE_DEPTH = 6
# Spark's JSON parser is limited to 20 million characters per string and 128 MiB per value.
_SAFE_RECORD_BYTES = 20_000_000


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role. Its text is the values at ``paths``, joined by blank lines."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Messages:
    """An array of turns at ``path``; ``role`` and ``text`` are paths within each element."""

    path: str
    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """Maps the fields of one record format to turns. In a path, ``[]`` selects array elements."""

    name: str
    parts: tuple[Turn | Messages, ...]
    optional: tuple[str, ...] = ("system",)

    def paths(self) -> set[str]:
        """Return all field paths that the layout reads."""
        field_paths: set[str] = set()
        for part in self.parts:
            if isinstance(part, Turn):
                field_paths.update(part.paths)
            else:
                field_paths.update(
                    f"{part.path}[].{leaf}" for leaf in (part.role, part.text)
                )
        return field_paths

    def fingerprints(self, known_paths: set[str]) -> list[str]:
        """Return this layout's fingerprint for every combination of its optional fields."""
        path_sets = (
            self.paths() - set(omitted)
            for count in range(len(self.optional) + 1)
            for omitted in combinations(self.optional, count)
        )
        signatures = (
            "\n".join(sorted(_with_parent_paths(paths) & known_paths))
            for paths in path_sets
        )
        return [
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        ]


_SYSTEM = Turn("system", ("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout(
        "completion",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout("messages", (_SYSTEM, Messages("messages", "role", "content"))),
    Layout("message_parts", (_SYSTEM, Messages("messages", "role", "content[].text"))),
    Layout(
        "speakers", (_SYSTEM, Messages("conversations", "from", "value", _ROLE_ALIASES))
    ),
    Layout("dialog", (_SYSTEM, Messages("dialog.turns", "speaker", "utterance.text"))),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert ``records`` (conv_id, record as JSON) to conv_id, fingerprint, layout and turns.

    Returns one row per input row, regardless of id; other columns are ignored. Fields that no
    layout reads are excluded from the fingerprint. Records that are null, unparseable or match no
    layout get a null layout and no turns. An unparseable record over 20 MB raises an error
    instead, as it may be valid but too large for Spark. In a message array, a null role or text
    becomes an empty string; a fixed-role turn whose fields are all null is omitted.
    """
    known_paths = set().union(*(layout.paths() for layout in layouts))
    depth = max(len(_with_parent_paths({path})) for path in known_paths)
    parsed_df = records.select("conv_id", _parse_record("record").alias("value"))
    value = F.col("value")
    fingerprint = F.col("fingerprint")
    present_paths = array_intersect(
        _field_paths(value, depth), lit(sorted(known_paths))
    )

    layout_name = lit(None).cast("string")
    turns = array().cast(_TURNS)
    for layout in reversed(layouts):
        is_match = fingerprint.isin(layout.fingerprints(known_paths))
        layout_name = when(is_match, layout.name).otherwise(layout_name)
        layout_turns = concat(*(_extract_turns(value, part) for part in layout.parts))
        turns = when(is_match, layout_turns).otherwise(turns)
    return parsed_df.withColumn("fingerprint", _hash_paths(present_paths)).select(
        "conv_id", "fingerprint", layout_name.alias("layout"), turns.alias("turns")
    )


def profile_layouts(records: DataFrame) -> DataFrame:
    """Count records per distinct set of field paths, to show which layouts a source needs."""
    paths = array_sort(_field_paths(F.col("value"), _MAX_PROFILE_DEPTH))
    parsed_df = records.select(_parse_record("record").alias("value"))
    return (
        parsed_df.select(paths.alias("paths"))
        .groupBy("paths")
        .agg(F.count("*").alias("records"))
    )


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Apply ``normalize_turns`` and render each record as conv_id, layout, text and segments.

    The segments (text, loss) concatenate to the full text and define its loss mask: loss is true
    for assistant content. Turn markers never occur inside a role or its content; see ``escape``.
    """

    def build_segments(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        parts = (
            (header, lit(False)),
            (escape(turn["text"]), turn["role"] == TRAINED_ROLE),
            (lit(TURN_END), lit(False)),
        )
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    segments = flatten(transform("turns", build_segments))
    rendered_df = normalize_turns(records, layouts).withColumn("segments", segments)
    text = array_join("segments.text", "")
    return rendered_df.select("conv_id", "layout", text.alias("text"), "segments")


def escape(text: Column) -> Column:
    r"""Escape turn markers by inserting a backslash into every ``<|``, ``<\|`` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(text: Column) -> Column:
    """Parse rendered text back into an array of turns (role, text)."""

    def parse_turn(block: Column) -> Column:
        role, body = (split(block, "\n", 2)[i] for i in (0, 1))
        content = unescape(substring_index(body, TURN_END, 1))
        return struct(url_decode(role).alias("role"), content.alias("text"))

    blocks = F.filter(split(text, re.escape(TURN_START)), lambda block: block != "")
    return transform(blocks, parse_turn)


def extract_training_text(segments: Column) -> Column:
    """Concatenate, in order, the unescaped text of the segments where loss is true."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def _parse_record(record: str) -> Column:
    may_be_too_large = octet_length(record) > _SAFE_RECORD_BYTES
    return when(may_be_too_large, parse_json(record)).otherwise(try_parse_json(record))


def _field_paths(value: Column, depth: int) -> Column:
    paths = transform(_nested_paths(value, depth), lambda path: ltrim(path, lit(".")))
    return array_distinct(paths)


def _nested_paths(value: Column, depth: int) -> Column:
    def build_node(label: Column, child: Column) -> Column:
        return struct(label.alias("label"), child.alias("child"))

    def expand_paths(node: Column) -> Column:
        node_path = array(node["label"])
        if depth == 1:
            return node_path
        subpaths = _nested_paths(node["child"], depth - 1)
        return concat(
            node_path, transform(subpaths, lambda path: concat(node["label"], path))
        )

    fields = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    elements = try_variant_get(value, "$", "array<variant>")
    children = coalesce(
        transform(
            fields,
            lambda entry: build_node(concat(lit("."), entry["key"]), entry["value"]),
        ),
        transform(elements, lambda element: build_node(lit("[]"), element)),
    )
    paths = array_distinct(flatten(transform(children, expand_paths)))
    return coalesce(paths, array().cast("array<string>"))


def _hash_paths(paths: Column) -> Column:
    return sha2(array_join(array_sort(paths), "\n"), 256)


def _with_parent_paths(paths: set[str]) -> set[str]:
    return {
        path[: match.start()]
        for path in paths
        for match in re.finditer(r"\.|\[|$", path)
    }


def _extract_turns(value: Column, part: Turn | Messages) -> Column:
    def build_turn(role: Column, text: Column) -> Column:
        role, text = (coalesce(col, lit("")) for col in (role, text))
        return struct(role.alias("role"), text.alias("text"))

    def parse_message(element: Column) -> Column:
        role = _extract_text(element, part.role)
        mapped_role = try_element_at(
            literal(dict(part.renamed_roles), "map<string,string>"), role
        )
        return build_turn(
            coalesce(mapped_role, role), _extract_text(element, part.text)
        )

    empty_turns = array().cast(_TURNS)
    if isinstance(part, Messages):
        elements = try_variant_get(value, f"$.{part.path}", "array<variant>")
        return coalesce(transform(elements, parse_message), empty_turns)
    texts = array_compact(array(*(_extract_text(value, path) for path in part.paths)))
    content = array_join(array_remove(texts, ""), "\n\n")
    return when(size(texts) > 0, array(build_turn(lit(part.role), content))).otherwise(
        empty_turns
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. Arrays are concatenated; a plain string is also accepted."""
    head, _, rest = path.partition("[].")
    plain_text = try_variant_get(value, f"$.{head}", "string")
    if not rest:
        return plain_text
    elements = try_variant_get(value, f"$.{head}", "array<variant>")
    texts = transform(elements, lambda element: _extract_text(element, rest))
    return coalesce(array_join(texts, ""), plain_text)
