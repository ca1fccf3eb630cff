"""Tests for fill-in-the-middle, using a list-slicing reference implementation and round-trip checks."""

import random
import re
from hashlib import sha256

import pytest

from embergrid.llm.fill_in_middle import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    WORD_PATTERN,
    InfillConfig,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import make_docs_df
from tests.support.compare import assert_same_rows

REFERENCE_UNIT_PATTERNS = {
    LINE_PATTERN: r"[^\n]*\n|[^\n]+",
    WORD_PATTERN: r"(?a)\s*\S+|\s+",
    CHARACTER_PATTERN: r"(?s).",
}
TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\r",
    " ",
    "\x85",
    " ",
    "a",
    "é",
    "😀",
    "$1",
    "\\",
    "<",
    "P>",
    "%d",
    "{2}",
]


def brute_force_fill_in_middle(doc_id, text, config):
    text = text or ""
    units = re.findall(REFERENCE_UNIT_PATTERNS[config.unit], text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or random_values[2] % 100 >= config.rate
    ):
        return doc_id, len(units), "plain", text, None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = [
        sentinel + part
        for sentinel, part in zip(config.marks, (prefix, suffix, middle))
    ]
    fim_format, order = (
        ("spm", (1, 0, 2))
        if random_values[3] % 100 < config.spm_rate
        else ("psm", (0, 1, 2))
    )
    return (
        doc_id,
        len(units),
        fim_format,
        "".join(segments[i] for i in order),
        len(prefix),
        len(middle),
        text,
    )


def assert_matches_brute_force(spark, rows, config=InfillConfig()):
    result_df = fill_in_middle(make_docs_df(spark, rows), config).withColumn(
        "original", restore_text(config)
    )
    assert_same_rows(
        result_df, [brute_force_fill_in_middle(*row, config) for row in rows]
    )


@pytest.mark.parametrize(
    "rule",
    [
        InfillConfig(),
        InfillConfig(WORD_PATTERN, 3, rate=60, spm_rate=20),
        InfillConfig(CHARACTER_PATTERN, marks=("[$1]", "[\\s]", "[${m}]")),
    ],
)
def test_random_texts_match_brute_force(spark, rule):
    rng = random.Random(rule.seed)
    rows = [
        (n - 50, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))))
        for n in range(400)
    ]
    assert {brute_force_fill_in_middle(*row, rule)[2] for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    assert_matches_brute_force(spark, rows, rule)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "a <M> b\n"),
        (None, "no\nid\n"),
        (5, "twi\nce"),
        (5, "twi\nce"),
    ]
    rows += [
        (6, "line\n" * 500_000),
        (7, "x" * 3_000_000),
        (2**63 - 1, "a\nb\nc"),
        (8, "ends like a mark <"),
    ]
    assert_matches_brute_force(spark, rows)
    assert fill_in_middle(make_docs_df(spark, [])).count() == 0


def test_plan_evaluates_each_regex_once_without_shuffle(spark, corpus_dir):
    result_df = fill_in_middle(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ).withColumn("original", restore_text())
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("regexp_extract_all") == plan.count("regexp_replace") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("|p|", "<S>", "<M>"), ("ab", "bc", "d"), ("", "a", "b")],
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(marks=marks)
