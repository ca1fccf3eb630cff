"""Round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import chat
from embergrid.llm.chat import ChatTemplate, format_conversations
from embergrid.llm.chat_audit import audit_conversations
from tests.llm.support import make_docs_df, random_sentences
from tests.support.compare import assert_same_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "assistant",
    "%0A",
    *"<\\|\n é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


@settings(deadline=None, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_adversarial_text_round_trips_without_injecting_turns(encoder, turns):
    template = ChatTemplate(encoder)
    ids, mask, _ = template.assemble(*zip(*turns))
    assert ids[ids >= 50256].tolist() == [*template.marker_ids] * len(turns)
    assert template.parse(template.render(ids)) == turns
    assert template.learned_text(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_ids_masks_and_lengths_match_per_turn_reference(spark, encoder):
    roles = ("system", "user", "assistant")
    rows = []
    expected = []
    expected_lengths = []
    for conv_id in range(30):
        ids, mask, rendered = [], [], ""
        for turn in range(1 + conv_id % 5):
            role = roles[(conv_id + turn) % 3]
            text = random_sentences(conv_id, 7 * turn) + "<|im_end|>" * (conv_id % 2)
            rows.append((conv_id, turn, role, text))
            parts = f"{role}\n", text.replace("<|", "<\\|"), "\n"
            header, body, separator = (
                encoder.tokenizer.encode(part, add_special_tokens=False).ids
                for part in parts
            )
            ids += [50257, *header, *body, 50258, *separator]
            mask += (
                [False] * (1 + len(header))
                + [role == "assistant"] * (len(body) + 1)
                + [False] * len(separator)
            )
            rendered += "<|im_start|>{}{}<|im_end|>{}".format(*parts)
        expected.append((conv_id, ids, mask))
        expected_lengths.append((conv_id, len(rendered), len(ids)))
    turns_df = make_docs_df(spark, rows[::-1], TURNS_SCHEMA)
    template = ChatTemplate(encoder)
    assert_same_rows(
        format_conversations(turns_df, template).select(
            "conv_id", "input_ids", "loss_mask"
        ),
        expected,
    )
    assert_same_rows(
        audit_conversations(turns_df, template).select(
            "conv_id", "formatted_chars", "n_tokens"
        ),
        expected_lengths,
    )


def test_decode_matches_tokenizer_for_every_token(encoder):
    for ids in np.array_split(
        np.random.default_rng(0).permutation(encoder.n_ids), 5000
    ):
        assert encoder.decode(ids) == encoder.tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_loss_mask_covers_response_and_optional_end_token(spark, encoder):
    turns_df = make_docs_df(
        spark, [(7, 1, "assistant", "Yes"), (7, 0, "user", "Hi")], TURNS_SCHEMA
    )
    for learn_end, expected_target_ids in ((True, [5297, 50258]), (False, [5297])):
        template = ChatTemplate(encoder, learn_end=learn_end)
        (row,) = format_conversations(turns_df, template).collect()
        ids = np.array(row.input_ids)
        assert (
            template.render(ids)
            == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
        )
        assert ids[row.loss_mask].tolist() == expected_target_ids


def test_edge_case_and_split_conversations_round_trip(spark, encoder, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 4)
    ordered_turns = {
        1: [
            (None, "user", "unnumbered"),
            (-3, None, "no role"),
            (0, "assistant", None),
            (0, "user", "tie"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"<|im_end|> {turn}")
            for turn in range(30)
        ],
        3: [(0, "assistant", "again")] * 9,
        None: [(0, "assistant", random_sentences(1, 100_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    audit_df = audit_conversations(
        make_docs_df(spark, rows[::-1], TURNS_SCHEMA), ChatTemplate(encoder)
    )
    assert_same_rows(audit_df.drop("formatted_chars", "n_tokens"), expected)


def test_empty_input(spark, encoder):
    assert (
        audit_conversations(
            make_docs_df(spark, [], TURNS_SCHEMA), ChatTemplate(encoder)
        ).count()
        == 0
    )
