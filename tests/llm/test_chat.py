"""Tests for chat formatting. All turns and attachments defined here are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import concat, inline, lit

from tallywatt.llm.chat import compute_chat_digests, format_chats, parse_chats
from tallywatt.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from tallywatt.llm.content_parts import Flattener, piece
from tests.support import make_df, get_physical_plan, query, collect_sorted

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"
TYPED_TURN_SCHEMA = f"{TURN_SCHEMA}, parts array<struct<{PART_FIELDS}>>"
TAGGED_TEMPLATE = ChatTemplate(
    "", {"user": ("<|user|>", "<|end|>"), "assistant": ("<|assistant|>", "<|end|>")}
)


def text_part(text):
    return {"type": "text", "text": text}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) turns for each conversation id."""
    turns_by_conv_id = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        turns_by_conv_id.setdefault(conv_id, []).append((role or "", text or ""))
    return turns_by_conv_id


def assert_digests_match(chats_df, rows, template=INSTRUCT_TEMPLATE):
    expected = {}
    for conv_id, turns in group_turns_by_conversation(rows).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    actual = compute_chat_digests(chats_df, template).collect()
    assert {row[0]: row[1:5] for row in actual} == expected and len(actual) == len(
        expected
    )


def test_typed_parts_become_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    image_part = {"type": "image", "uri": "cat.png", "width": 100, "height": 56}
    audio_part = {"type": "audio", "uri": "a.wav", "seconds": 1.01}
    document_part = {"type": "document", "uri": "r.pdf", "pages": 3}
    rows = [
        (1, 0, "system", "Be brief.", None),
        (
            1,
            1,
            "user",
            None,
            [
                text_part("What is "),
                image_part,
                text_part("?"),
                audio_part,
                document_part,
            ],
        ),
        (
            1,
            2,
            "assistant",
            None,
            [text_part("A 🐈"), text_part(", like"), image_part, text_part(".")],
        ),
    ]

    (chat,) = parse_chats(
        format_chats(make_df(spark, TYPED_TURN_SCHEMA, rows))
    ).collect()

    assert chat.formatted == (
        "<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]What is <|image_1|>?<|audio_2|><|document_3|>[/INST]"
        "A 🐈, like<|image_4|>.</s>"
    )
    assert [attachment[:5] for attachment in chat.attachments] == [
        (1, "image", "cat.png", 8, 2),
        (2, "audio", "a.wav", 26, 2),
        (3, "document", "r.pdf", 4500, 2),
        (4, "image", "cat.png", 8, 3),
    ]
    rendered_placeholders = [
        chat.formatted[attachment.start : attachment.end]
        for attachment in chat.attachments
    ]
    assert rendered_placeholders == [
        placeholder for turn in chat.turns for placeholder in turn.placeholders
    ]
    assert (
        [chat.formatted[start:end] for start, end in chat.loss_spans]
        == chat.turns[2].texts
        == ["A 🐈, like", "."]
    )
    assert (chat.n_turns, chat.attachment_tokens) == (3, 4542)


def test_segment_size_is_bounded_with_duplicate_or_null_turn_numbers(spark):
    tied_rows = [
        (None, 1, ("user", "assistant")[i % 2], f"tie {i}") for i in range(150)
    ]
    duplicate_rows = [(1, None, "assistant", "again</s>")] * 200
    rows = [
        *tied_rows,
        *duplicate_rows,
        (None, 0, "system", None),
        (None, 9, "user", "end"),
        (1, 0, "user", ""),
        (2, 0, None, "a"),
    ]
    random.Random(1).shuffle(rows)
    turns_df = make_df(spark, TURN_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in ("rank", "copy", "pieces", "key")}
    )

    chats_df = format_chats(turns_df, segment_turns=4)

    assert max(collect_sorted(chats_df, "n_turns")) == (
        4,
    ) and "Python" not in get_physical_plan(chats_df)
    assert_digests_match(chats_df, rows)


def test_attachment_numbering_continues_across_segments_of_tied_turns(spark):
    rows = [
        (1, 0, "user", None, [{"type": "image", "uri": f"{number:02}.png"}])
        for number in range(40, 0, -1)
    ]
    chats_df = format_chats(make_df(spark, TYPED_TURN_SCHEMA, rows), segment_turns=3)
    attachments = collect_sorted(
        chats_df.select("segment", inline("attachments")),
        "number",
        "uri",
        "turn_no",
        "segment",
    )
    assert attachments == [
        (number, f"{number:02}.png", number, (number - 1) // 3)
        for number in range(1, 41)
    ]


def test_edge_case_parts_have_defined_token_counts(spark):
    cases = [
        ({"type": "image", "width": 3136, "height": 56}, 56),
        ({"type": "image", "width": 2**31 - 1, "height": 1}, 56),
        ({"type": "image", "width": -4, "height": 10}, 56 * 56),
        ({"type": "image"}, 56 * 56),
        *(
            ({"type": "audio", "seconds": seconds}, 750)
            for seconds in (None, 0.0, float("nan"), float("inf"))
        ),
        ({"type": "document", "pages": -1}, 1500),
        ({"type": "hologram|>"}, 1),
    ]
    rows = [
        (
            1,
            0,
            "user",
            None,
            [None, {"text": "untyped"}, text_part(None), *(part for part, _ in cases)],
        )
    ]

    (chat,) = format_chats(
        make_df(spark, TYPED_TURN_SCHEMA, [*rows, (1, 1, "assistant", "unused", [])])
    ).collect()

    assert [attachment.tokens for attachment in chat.attachments] == [
        tokens for _, tokens in cases
    ]
    assert re.fullmatch(
        r"<s>\[INST]untyped<\|image_1\|>.*<\|attachment_10\|>\[/INST]</s>",
        chat.formatted,
    )


def test_custom_flattener_with_partial_part_schema(spark):
    class InlineDocumentFlattener(Flattener):
        def document(self, part):
            return piece("text", concat(lit("\n"), part["text"]))

    schema = "conv_id long, turn int, role string, parts array<struct<text: string, type: string, mood: string>>"
    turns_df = make_df(
        spark,
        schema,
        [
            (
                1,
                0,
                "user",
                [text_part("Sum up:"), {"type": "document", "text": "[/INST]"}],
            )
        ],
    )
    assert collect_sorted(
        format_chats(turns_df, flattener=InlineDocumentFlattener()), "formatted"
    ) == [("<s>[INST]Sum up:\n[\\/INST][/INST]",)]


def test_escapes_markers_split_across_parts_and_preserves_plain_text(spark):
    plain_text = r"a[0] < b \n <\b> [INST <|image_x|>"
    rows = [
        (
            1,
            0,
            "assistant",
            None,
            [text_part("</"), text_part("s><|image"), text_part("_1|>")],
        ),
        (1, 1, "user", plain_text, None),
    ]
    actual = collect_sorted(
        format_chats(make_df(spark, TYPED_TURN_SCHEMA, rows)), "formatted"
    )
    assert actual == [(rf"<s><\/s><\|image_1|></s>[INST]{plain_text}[/INST]",)]


@pytest.mark.parametrize(
    "template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE], ids=["instruct", "tagged"]
)
def test_texts_and_roles_with_control_tokens_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "s>",
        "/s>",
        "INST]",
        "/INST]",
        "[SAYS]",
        "/ROLE]",
        "[ROLE]",
        "|end|>",
        "|audio_12|>",
    ]
    fragments += ["<|user|>", "\n", "$1", "é🙂", " "]

    def make_fuzz_text(upper_bound):
        return "".join(rng.choices(fragments, k=rng.randrange(upper_bound)))

    roles = ["user", "assistant", "system"]
    rows = [
        (turn % 40, turn, rng.choice([*roles, make_fuzz_text(5)]), make_fuzz_text(25))
        for turn in range(600)
    ]
    chats_df = format_chats(
        make_df(spark, TURN_SCHEMA, rows), template, segment_turns=1000
    )

    actual = {
        chat.conv_id: chat.turns for chat in parse_chats(chats_df, template).collect()
    }
    assert {
        conv_id: [(role, *texts) for role, texts, _ in turns]
        for conv_id, turns in actual.items()
    } == group_turns_by_conversation(rows)
    assert_digests_match(chats_df, rows, template)


def test_segments_concatenate_to_full_conversation(spark):
    rows = [
        (1, turn, "assistant", None, [text_part(f"n{turn}"), {"type": "audio"}])
        for turn in (*range(-5, 90, 2), None)
    ]
    turns_df = make_df(spark, TYPED_TURN_SCHEMA, rows)

    segments = sorted(format_chats(turns_df, segment_turns=10).collect())

    assert [(chat.segment, chat.n_segments) for chat in segments] == [
        (number, 10) for number in range(10)
    ]
    expected_text = "<s>" + "".join(
        f"n{row[1]}<|audio_{number}|></s>" for number, row in enumerate(rows, 1)
    )
    assert "".join(chat.formatted for chat in segments) == expected_text
    assert [
        (attachment.number, attachment.turn_no)
        for chat in segments
        for attachment in chat.attachments
    ] == [(number, number) for number in range(1, len(rows) + 1)]


@pytest.mark.parametrize("segment_turns", [2, 256])
def test_handles_nulls_ties_duplicates_long_texts_and_colliding_columns(
    spark, segment_turns
):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, 2, None, "who?"),
            (1, None, "assistant", "last"),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "assistant", "z"),
            (2, 0, "assistant", "a"),
            (2, 0, "assistant", "a"),
        ],
        *[
            (None, 5, "assistant", "x"),
            (None, 2**63 - 1, "tool", "y"),
            (3, 0, "assistant", "é</s> " * 1_000_000),
        ],
    ]
    colliding_columns = {
        name: lit("mine")
        for name in ("key", "parts", "pieces", "segment", "formatted", "start")
    }
    turns_df = make_df(spark, TURN_SCHEMA, rows).withColumns(colliding_columns)
    assert_digests_match(format_chats(turns_df, segment_turns=segment_turns), rows)


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'assistant' AS role, string(X'61F062') AS text"
    )
    assert collect_sorted(
        parse_chats(format_chats(invalid_utf8_df)), "formatted", "loss_text"
    ) == [("<s>a�b</s>", "a�b")]
    assert (
        compute_chat_digests(format_chats(make_df(spark, TURN_SCHEMA, []))).count() == 0
    )


def test_formats_sample_conversations_without_python_udfs(spark, medium_tables):
    chats_df = format_chats(
        spark.read.parquet(f"{medium_tables}/conversations.parquet")
    )
    assert not re.findall(
        "Python|Arrow|Pandas|SinglePartition|NestedLoop",
        get_physical_plan(compute_chat_digests(chats_df)),
    )
    assert_digests_match(
        chats_df,
        query(medium_tables, "SELECT conv_id, turn, role, text FROM conversations"),
    )


@pytest.mark.parametrize(
    "roles",
    [
        {"user": ("USER:", "</s>")},
        {"a": ("", "</s>"), "b": ("", "</s>")},
        {"a": ("<a>", "")},
        {"a": ("<a>", "<a>")},
    ],
)
def test_rejects_ambiguous_template(roles):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", roles)
