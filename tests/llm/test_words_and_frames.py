"""Test the tokenization and DataFrame helpers shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm.frames import join_summary, summarize_groups
from embergrid.llm.words import Words, slice_batches
from embergrid.runtime import create_small_df
from tests.support.compare import assert_same_rows

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n\x1c\xa0", max_size=40), max_size=6)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　aZé1.,'<|中😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.between_spaces(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(decoded))
        == len(set(words.hashes()))
        == len(set(zip(decoded, words.hashes())))
    )


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_cached_chunk_encoding_matches_whole_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encoder_matches_tokenizer_across_unicode_scripts(encoder):
    text = " ".join(
        f"{letter} the{letter}re {letter * 3}" for letter in map(chr, range(0x600))
    )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_slice_batches_yields_every_row_exactly_once():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", "y" * 900, "z"]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], 2000))
    assert (
        len(slices) > 1
        and pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    )


def test_skewed_null_key_is_fully_joined_and_salted_across_partitions(
    spark, no_broadcast
):
    df = create_small_df(
        spark, [(n, None if n < 900 else n % 7) for n in range(970)], "id INT, key INT"
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined_df = join_summary(
            df, summarize_groups(df, ["key"]), ["key"], spread_by="id"
        )
        assert_same_rows(
            joined_df.select("id", "n_rows"),
            [(n, 900 if n < 900 else 10) for n in range(970)],
        )
        assert (
            joined_df.selectExpr("key", "spark_partition_id()")
            .distinct()
            .filter("key IS NULL")
            .count()
            > 1
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
