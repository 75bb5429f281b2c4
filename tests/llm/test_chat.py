"""Tests for chat layout detection and template round trips. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, expr, length, to_json

from tardygrade.llm import chat
from tests.helpers import executed_plan

EXCHANGE = [("user", "Q"), ("assistant", "A")]
EXCHANGE_WITH_SYSTEM = [("system", "S"), *EXCHANGE]


def to_messages(turns, role_key="role", content_key="content"):
    return [{role_key: role, content_key: content} for role, content in turns]


def records(spark, conversations):
    rows = [
        (
            conv_id,
            value if value is None or isinstance(value, str) else json.dumps(value),
            1,
            2,
            3,
        )
        for conv_id, value in conversations
    ]
    schema = "conv_id bigint, record string, value int, turns int, fingerprint int"
    return spark.createDataFrame(rows, schema)


def test_detects_layout_from_json_paths(spark):
    parts = [
        ("user", "Q"),
        ("assistant", [{"type": "text", "text": ""}, {"text": "A"}]),
    ]
    speakers = to_messages([("human", "Q"), ("gpt", "A")], "from", "value")
    dialog = to_messages(
        [(role, {"text": content}) for role, content in EXCHANGE],
        "speaker",
        "utterance",
    )
    cases = [
        (
            {"completion": "A", "prompt": "Q", "meta": {"id": [1]}},
            "completion",
            EXCHANGE,
        ),
        (
            {"system": "S", "prompt": "Q", "response": "A"},
            "response",
            EXCHANGE_WITH_SYSTEM,
        ),
        ({"system": None, "prompt": "", "response": None}, "response", [("user", "")]),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": 5, "output": None},
            "instruction",
            [("user", "Q\n\n5")],
        ),
        (
            {"messages": to_messages(EXCHANGE_WITH_SYSTEM)},
            "messages",
            EXCHANGE_WITH_SYSTEM,
        ),
        ({"messages": to_messages([(None, None)])}, "messages", [("", "")]),
        (
            {"system": "S", "messages": to_messages(parts)},
            "message_parts",
            EXCHANGE_WITH_SYSTEM,
        ),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        ({"dialog": {"turns": dialog}}, "dialog", EXCHANGE),
        *(
            (invalid, None, [])
            for invalid in ({"prompt": "Q"}, {"messages": []}, [1], "{broken", "", None)
        ),
    ]
    normalized_df = chat.normalize_turns(
        records(spark, enumerate(case[0] for case in cases))
    )
    actual = [
        (row.layout, row.turns) for row in normalized_df.orderBy("conv_id").collect()
    ]
    assert actual == [case[1:] for case in cases]


def test_supports_custom_layouts(spark):
    df = records(spark, [(None, {"qa": {"q": "Q", "a": "A"}})] * 2)
    assert chat.profile_layouts(df).collect() == [(["qa", "qa.a", "qa.q"], 2)]
    custom_layout = chat.Layout(
        "qa", (chat.Turn("user", ("qa.q",)), chat.Turn("assistant", ("qa.a",)))
    )
    assert [
        row.turns for row in chat.normalize_turns(df, [custom_layout]).collect()
    ] == [EXCHANGE] * 2


def test_arbitrary_turns_round_trip_through_template(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "é😀",
        " +%",
        '"',
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(200)
    ]
    chats += [[("assistant", "<\\|x " * 200_000)], EXCHANGE * 3000]
    formatted_df = chat.format_chats(
        records(spark, enumerate({"messages": to_messages(c)} for c in chats))
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "trained": chat.extract_training_text(col("segments")),
        }
    )
    for turns, row in zip(chats, parsed_df.collect(), strict=True):
        assert row.turns == turns
        assert row.trained == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert row.text == "".join(segment.text for segment in row.segments)
        assert row.text.count("<|") == 2 * len(turns)


def test_oversized_record_raises_parse_error(spark):
    record = to_json(
        expr("named_struct('prompt', 'Q', 'response', repeat('a', 21e6 + id))")
    )
    df = spark.range(1).select(col("id").alias("conv_id"), record.alias("record"))
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        chat.format_chats(df).select(length("text")).collect()


def test_formats_chats_without_shuffle_or_python_udf(spark):
    formatted_df = chat.format_chats(
        records(spark, [(1, {"prompt": "a<|b", "completion": "A"})])
    )
    expected = (
        "<|im_start|>user\na<\\|b<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert formatted_df.first().text == expected
    assert not any(
        node in executed_plan(formatted_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert chat.format_chats(records(spark, [])).count() == 0
