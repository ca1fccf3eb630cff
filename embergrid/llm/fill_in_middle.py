"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) in pure Spark SQL, using counted regex quantifiers.

A text is treated as a sequence of units, such as lines. After counting the units and sampling two split points, each
row gets its own regex: `unit{a}`, `unit{b - a}` and the remainder. A single match captures and reorders the three
parts. The quantifiers are possessive, so the matcher keeps no backtracking state and needs no stack for long texts.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    regexp_count,
    regexp_replace,
    substring_index,
    when,
)

LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
WORD_PATTERN = r"\s*+\S++|\s++"
CHARACTER_PATTERN = r"(?s:.)"

# Output order of the parts for each FIM form.
_PART_ORDER_BY_FORM = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: `rate` percent of texts are transformed, and `spm_rate` percent of those use suffix-first order.

    `unit` is a Java regex whose left-to-right matches must be non-empty and cover any text. `marks` are the sentinel
    tokens for the prefix, suffix and middle. Sampling is deterministic and depends only on `seed` and `doc_id`.
    """

    unit: str = LINE_PATTERN
    seed: int = 7
    rate: int = 100
    spm_rate: int = 50
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.rate <= 100 and 0 <= self.spm_rate <= 100):
            raise ValueError("rates are percentages")
        has_nested_marks = any(
            left in right for left, right in permutations(self.marks, 2)
        )
        pairs = product(self.marks, repeat=2)
        if has_nested_marks or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "marks that can overlap could not be told from the text around them"
            )

    def mark(self, part: str) -> str:
        """Return the sentinel token for the prefix, suffix or middle."""
        return self.marks[_PART_ORDER_BY_FORM["psm"].index(part)]


def fill_in_middle(docs: DataFrame, config: InfillConfig = InfillConfig()) -> DataFrame:
    """Split each text at two unit boundaries sampled by hash, and move the middle part to the end.

    Returns one row per input row with `doc_id`, `n_units`, `form` (psm, spm or plain), the transformed `text`, and
    `prefix_chars` and `middle_chars` (lengths in code points, null for plain rows). No shuffle is required.

    A text stays plain if it is not sampled, contains a sentinel token, or is empty. Null texts are treated as empty,
    and long texts are not truncated. Equal split points give an empty middle. Rows with the same id, including null,
    get the same random draws. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    digest_sql = f"sha2(concat('{config.seed}:', coalesce(STRING(doc_id), '')), 256)"
    draws_sql = ", ".join(
        f"BIGINT(conv(substring(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)
    )
    cuts_sql = "array_sort(array(draws[0] % (n_units + 1), draws[1] % (n_units + 1)))"
    prepared_df = (
        docs.selectExpr("BIGINT(doc_id) AS doc_id", "coalesce(text, '') AS text")
        .withColumns(
            {
                "n_units": regexp_count("text", lit(config.unit)).cast("long"),
                "digest": expr(digest_sql),
            }
        )
        .selectExpr("*", f"array({draws_sql}) AS draws")
        .withColumns({"cuts": expr(cuts_sql), "form": _choose_form(config)})
    )
    templates = {
        form: lit("".join(_replacement_template(config, part) for part in order))
        for form, order in _PART_ORDER_BY_FORM.items()
    }
    text = coalesce(
        regexp_replace("text", _split_pattern(config), _select_by_form(templates)),
        "text",
    )
    lengths = {
        f"{part}_chars": length(extract_part(part, config)).cast("long")
        for part in ("prefix", "middle")
    }
    return prepared_df.select(
        "doc_id", "n_units", "form", text.alias("text")
    ).withColumns(lengths)


def extract_part(part: str, config: InfillConfig = InfillConfig()) -> Column:
    """Extract the prefix, suffix or middle from a transformed `text` given its `form`. Null for plain rows."""
    part_by_form = {}
    for form, order in _PART_ORDER_BY_FORM.items():
        tail = substring_index("text", config.mark(part), -1)
        next_parts = order[order.index(part) + 1 :]
        part_by_form[form] = (
            substring_index(tail, config.mark(next_parts[0]), 1) if next_parts else tail
        )
    return _select_by_form(part_by_form)


def restore_text(config: InfillConfig = InfillConfig()) -> Column:
    """Reconstruct the original text using only the `text` and `form` columns returned by `fill_in_middle`."""
    return coalesce(
        concat(
            *(extract_part(part, config) for part in ("prefix", "middle", "suffix"))
        ),
        "text",
    )


def _choose_form(config: InfillConfig) -> Column:
    is_plain = expr(f"text = '' OR draws[2] % 100 >= {config.rate}")
    for sentinel in config.marks:
        is_plain |= col("text").contains(sentinel)
    return (
        when(is_plain, "plain")
        .when(expr(f"draws[3] % 100 < {config.spm_rate}"), "spm")
        .otherwise("psm")
    )


def _split_pattern(config: InfillConfig) -> Column:
    repeated_unit = f"(?:{config.unit.replace('%', '%%')}){{%d}}+"
    pattern = (
        rf"\A(?<prefix>{repeated_unit})(?<middle>{repeated_unit})(?<suffix>(?s:.*+))"
    )
    return format_string(pattern, expr("cuts[0]"), expr("cuts[1] - cuts[0]"))


def _replacement_template(config: InfillConfig, part: str) -> str:
    return re.sub(r"[\\$]", r"\\\g<0>", config.mark(part)) + "${" + part + "}"


def _select_by_form(values: dict[str, Column]) -> Column:
    return when(col("form") == "psm", values["psm"]).when(
        col("form") == "spm", values["spm"]
    )
