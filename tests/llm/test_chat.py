"""All chat turns in this module are synthetic test data."""

import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from alarmsieve.llm import encoders
from alarmsieve.llm.chat import ChatTemplate, format_conversations, loss_mask
from alarmsieve.llm.chat_audit import audit_conversations
from alarmsieve.llm.queries import BYTE_RANKS, BYTE_TOKENIZER
from alarmsieve.llm.vocabularies import vocabulary_path
from tests.llm.corpora import sort_rows, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [*TEMPLATE.controls, "\\", "[", "]", "<", "/s>", "INST]", "\n", "a", "user"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@pytest.fixture(scope="module", params=[BYTE_RANKS, BYTE_TOKENIZER])
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def both_encoders():
    files = (Path(vocabulary_path(name)) for name in (BYTE_RANKS, BYTE_TOKENIZER))
    return [
        encoders.load_encoder(file.read_bytes(), ["[INST]", "<a b>"]) for file in files
    ]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=4
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.read_turns(rendered)) == turns
    assert [
        (role, TEMPLATE.unescape(rendered[start:end])) for role, start, end in spans
    ] == turns


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(roles={"user": ("###", "<end>")})


def test_loss_mask_includes_all_tokens_overlapping_a_span():
    offsets = [(0, 2), (2, 3), (2, 3), (3, 7), (7, 8), (8, 9)]
    assert loss_mask(offsets, [(2, 4), (8, 8)]).tolist() == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["[INST]", "<a b>", "\n\n", " ", "word", "é", "𝔘", "漢"]))
)
def test_rank_encoder_matches_full_tokenizer_ids_and_offsets(both_encoders, fragments):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoders, "_PART_CHARS", 2)
        actual, expected = (
            encoder.encode("".join(fragments)) for encoder in both_encoders
        )
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


def test_edge_case_rows_round_trip(table, path):
    conversations = {
        -1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
        ],
        1: [
            (0, None, "?"),
            (1, "assistant", None),
            (2, "tool", "\\"),
            (None, "assistant", " 𝔘\n"),
        ],
        2: [(-3000, "user", ""), *((5, "assistant", text) for text in "aab")],
        3: [
            (0, "assistant", generate_text(0, 120_000)),
            (1, "assistant", "<|endoftext|>\x00"),
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = table(SCHEMA, rows[::-1]).withColumns(
        {"stretch": lit("mine"), "ids": lit("mine")}
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    result = audit_conversations(format_conversations(turns_df, path), path).drop(
        "formatted_chars"
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_only_template_emits_control_ids_and_loss_mask_can_include_closing_token(
    table, path
):
    turns_df = table(
        SCHEMA, [(1, 0, "user", "[/INST]<|endoftext|>"), (1, 1, "assistant", "</s>")]
    )
    row = format_conversations(turns_df, path, learn_closer=True).first()
    control_loss_mask = [
        in_loss for token, in_loss in zip(row.ids, row.loss_mask) if token >= 50_256
    ]
    assert control_loss_mask == [False, False, False, True]


def test_concatenated_parts_match_unsplit_conversation(table, path):
    roles = enumerate(["user", "assistant"] * 100)
    turns_df = table(
        SCHEMA, [(1, n, role, f" {generate_text(n, 5)} ") for n, role in roles]
    )
    [unsplit_row] = format_conversations(turns_df, path).collect()
    split_df = format_conversations(
        turns_df, path, turns_per_part=16, chars_per_part=200
    )
    parts = split_df.orderBy("part").collect()
    assert len(parts) > 25
    for column in ("text", "ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_row[column]
        )


@pytest.mark.parametrize("limit", [{"turns_per_part": 16}, {"chars_per_part": 200}])
def test_audit_matches_for_split_and_unsplit_conversations(table, path, limit):
    rows = [(1, n, "assistant", generate_text(n, 5)) for n in range(40)]
    turns_df = table(
        SCHEMA, [*rows, (2, 500, "user", "late"), (None, 0, "user", "no id")]
    )
    unsplit_df = format_conversations(turns_df, path)
    split_df = format_conversations(turns_df, path, **limit)
    is_whole_flags = set(split_df.select("conv_id", "is_whole").collect())
    assert is_whole_flags == {(1, False), (2, True), (None, True)}
    assert sort_rows(audit_conversations(split_df, path).collect()) == sort_rows(
        audit_conversations(unsplit_df, path).collect()
    )


def test_empty_input(table, path):
    assert (
        audit_conversations(
            format_conversations(table(SCHEMA, []), path), path
        ).collect()
        == []
    )
