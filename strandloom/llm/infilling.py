"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al. 2022), using only column expressions.

`regexp_count` counts the units in a text, and a hash of its id picks two split points. A per-row pattern, with the two
unit counts as possessive quantifiers, then captures prefix, middle and suffix in a single match, and the replacement
reorders them. The pattern never backtracks, so it runs in linear time and constant stack space.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    instr,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    when,
)

from strandloom.llm.columns import null_to_empty

# Unit patterns. A text is only split at unit boundaries.
CODE_POINT_PATTERN = r"."
WORD_PATTERN = r"\S++\s*+|\s++"
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"

# Output order of the prefix (0), middle (1) and suffix (2) for each FIM format.
_SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

# Spark keeps every match it counts in memory, so units are counted in chunks of this size where possible.
_UNITS_PER_MATCH = 64


def _escape_regex(text: str) -> str:
    """Escape `text` for use as a literal in a Java regex pattern or replacement."""
    return "".join(
        f"\\{char}" if char.isascii() and not char.isalnum() else char for char in text
    )


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the texts are transformed, and `spm_percent` of those use the suffix-first format.

    `unit` is a regex without capturing groups whose matches must be non-empty and cover any text without gaps.
    `sentinels` mark the start of the prefix, middle and suffix. Change `seed` for new split points, e.g. per epoch.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    unit: str = CODE_POINT_PATTERN
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError(
                f"percentages must be from 0 to 100, got {self.percent} and {self.spm_percent}"
            )
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            left.endswith(right[:n])
            for left, right in pairs
            for n in range(1, len(right))
        ):
            raise ValueError(
                f"sentinels that can overlap could not be told apart: {self.sentinels}"
            )

    def draw(self, index: int) -> Column:
        """Return one of the row's four pseudorandom 32-bit values, derived only from the seed and `doc_id`."""
        digest = sha2(
            concat(lit(f"{self.seed}:"), null_to_empty(col("doc_id").cast("string"))),
            256,
        )
        return conv(substring(digest, 1 + 8 * index, 8), 16, 10).cast("long")

    def count_units(self, text: Column) -> Column:
        chunk_pattern = lit(rf"(?s)\G(?:{self.unit}){{{_UNITS_PER_MATCH}}}+")
        n_remaining = regexp_count(
            regexp_replace(text, chunk_pattern, lit("")), lit(f"(?s){self.unit}")
        )
        return (
            _UNITS_PER_MATCH * regexp_count(text, chunk_pattern).cast("long")
            + n_remaining
        )


def _select_by_form(values_by_form: dict[str, Column]) -> Column:
    return when(col("form") == "psm", values_by_form["psm"]).when(
        col("form") == "spm", values_by_form["spm"]
    )


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig | None = None
) -> DataFrame:
    """Add `n_units`, `form` (psm, spm or plain), the transformed `fim_text`, `prefix_chars` and `middle_chars`.

    A text stays plain, with null segment lengths, if it is not sampled, is null or empty, or contains a sentinel, which
    would make the transformation irreversible. Sampling is deterministic per `doc_id`, so duplicate rows get the same
    result; a null id is treated as an empty string.
    """
    config = config or InfillingConfig()
    text = null_to_empty("text")
    fim_text = col("fim_text")
    sentinels = config.sentinels
    has_sentinel = reduce(or_, map(text.contains, sentinels))
    is_plain = (text == "") | has_sentinel | (config.draw(2) % 100 >= config.percent)
    form = (
        when(is_plain, "plain")
        .when(config.draw(3) % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    split_points = [config.draw(index) % (col("n_units") + 1) for index in range(2)]
    unit_counts = [least(*split_points), F.abs(split_points[0] - split_points[1])]
    groups = (
        concat(lit(f"((?:{config.unit}){{"), count.cast("string"), lit("}+)"))
        for count in unit_counts
    )
    pattern = concat(lit(r"(?s)\A"), *groups, lit("(.*+)"))
    replacements = {
        name: lit(
            "".join(
                f"{_escape_regex(sentinels[segment])}${segment + 1}"
                for segment in order
            )
        )
        for name, order in _SEGMENT_ORDERS.items()
    }
    reordered = when(col("form") == "plain", text).otherwise(
        regexp_replace(text, pattern, _select_by_form(replacements))
    )

    def segment_length(segment: int, order: tuple[int, ...]) -> Column:
        starts = [*(instr(fim_text, sentinels[i]) for i in order), length(fim_text) + 1]
        return (
            starts[order.index(segment) + 1]
            - starts[order.index(segment)]
            - len(sentinels[segment])
        ).cast("long")

    length_columns = {
        column: _select_by_form(
            {
                name: segment_length(segment, order)
                for name, order in _SEGMENT_ORDERS.items()
            }
        )
        for segment, column in enumerate(["prefix_chars", "middle_chars"])
    }
    annotated_df = documents.withColumns(
        {"n_units": config.count_units(text), "form": form}
    )
    return annotated_df.withColumn("fim_text", reordered).withColumns(length_columns)


def restore_order(
    fim_df: DataFrame, config: InfillingConfig | None = None
) -> DataFrame:
    """Invert `fill_in_middle`: add the original text as `restored_text`, using only `fim_text` and `form`."""
    sentinels = (config or InfillingConfig()).sentinels

    def restore_text(order: tuple[int, ...]) -> Column:
        first, second, third = (_escape_regex(sentinels[segment]) for segment in order)
        replacement = "".join(f"${order.index(segment) + 1}" for segment in range(3))
        return regexp_replace(
            "fim_text", rf"(?s)\A{first}(.*?){second}(.*?){third}(.*+)", replacement
        )

    restored = _select_by_form(
        {name: restore_text(order) for name, order in _SEGMENT_ORDERS.items()}
    )
    return fim_df.withColumn("restored_text", restored.otherwise(col("fim_text")))
