"""All turns here are synthetic, and many are adversarial inputs for the chat template."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from homestand.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.llm.support import assert_no_python_udfs, generate_text, table
from tests.support import assert_rows_equal

_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_TAGGED_TEMPLATE = ChatTemplate(
    "<|begin|>",
    {role: (f"<|start|>{role}\n", "<|end|>\n") for role in ("user", "assistant")},
    ("<|role|>", "<|says|>", "<|end|>\n"),
)


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_conflicting_text_and_loss_mask_covers_assistant_turns(spark):
    turns = [
        (1, 1, "assistant", "é </s> b"),
        (1, 0, "user", "a < b & [c] 😀"),
        (1, 2, "tool", "&#91; [INST]"),
    ]
    [row] = format_conversations(table(spark, turns, _TURNS_SCHEMA)).collect()
    assert row.formatted == (
        "<s>[INST]a < b & [c] 😀[/INST][ASST]é &#60;/s> b</s>[ROLE]tool[/ROLE]&#38;#91; &#91;INST][/TURN]"
    )
    [span] = row.loss_spans
    assert (row.n_turns, row.n_escaped) == (3, 2)
    assert row.formatted[span.first_char :][: span.n_chars] == "é &#60;/s> b"
    assert (
        row.formatted.encode()[span.first_byte :][: span.n_bytes].decode()
        == "é &#60;/s> b"
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), _TAGGED_TEMPLATE], ids=["instruction", "tagged"]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "&#91;",
        "&#60;",
        "&#38;",
        "&",
        "#38;",
        "INST]",
        "/s>",
        "$1",
        *"<[\n\\é",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "",
        None,
        *template.other_role,
        "&#91;",
    ]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in [None, *range(60)]
        for turn in range(-2, rng.randint(0, 12))
    ]
    turns += [
        (60, 0, "user", None),
        *[(60, 1, "assistant", generate_text(0, 50_000))] * 2,
        (60, None, "assistant", "last"),
    ]
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(conv_turns),
                _sha256(transcript),
                len(loss_text),
                _sha256(loss_text),
            )
        )

    rng.shuffle(turns)
    turns_df = table(spark, turns, _TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS rendered"
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, template, turns_per_part=5), template
    )
    assert_rows_equal(audit_df.drop("formatted_chars"), expected)
    assert_no_python_udfs(audit_df)


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = spark.range(1000).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    parts_df = format_conversations(turns_df, turns_per_part=100)
    assert_rows_equal(
        parts_df.select("part", "n_turns"), [(part, 100) for part in range(10)]
    )
    assert audit_conversations(format_conversations(turns_df.limit(0))).collect() == []


def test_parser_rejects_malformed_conversations(spark):
    texts = [
        "[INST]no begin[/INST]",
        "<s>[INST]open",
        "<s>[INST]a</s>b[/INST]",
        "<s>[INST]a[/INST]x",
        "<s>[ASST]</s>",
    ]
    parsed_df = table(spark, enumerate(texts)).select(
        "doc_id", ChatTemplate().parse(F.col("text"))
    )
    assert [turns for _, turns in sorted(parsed_df.collect())] == [
        None,
        [None],
        [None],
        [None],
        [("assistant", "")],
    ]


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="opener"):
        ChatTemplate(markers={"user": ("<a", ">"), "assistant": ("<a>", ">")})
    with pytest.raises(ValueError, match="escape"):
        ChatTemplate(begin="&begin")
