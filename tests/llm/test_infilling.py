import re
from hashlib import sha256

import pytest

from strandloom.llm import sql
from strandloom.llm.infilling import (
    LINE_PATTERN,
    WORD_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_order,
)
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMA, generate_prose
from tests.support.compare import assert_rows_equal, physical_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <S> b",
    "<P<M<S P>S>M>",
    "$1 \\2 \\E",
    "🫠" * 128,
    "x\r\n \n",
    "[$pre]",
    generate_prose(0, 200),
]


def expected_infilling(doc_id, text, config):
    text, digest = (
        text or "",
        sha256(f"{config.seed}:{'' if doc_id is None else doc_id}".encode()).digest(),
    )
    units = re.findall(config.unit, text, re.DOTALL | re.ASCII)
    draws = [int.from_bytes(digest[start : start + 4]) for start in range(0, 16, 4)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", text, None, None
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = [
        "".join(part_units)
        for part_units in (units[:low], units[low:high], units[high:])
    ]
    prefix, middle, suffix = map(str.__add__, config.sentinels, parts)
    if draws[3] % 100 < config.spm_percent:
        return len(units), "spm", suffix + prefix + middle, len(parts[0]), len(parts[1])
    return len(units), "psm", prefix + suffix + middle, len(parts[0]), len(parts[1])


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(2, 100, 50, WORD_PATTERN, ("[$pre]", "(\\mid)", "«🫠»")),
        InfillingConfig(3, 80, 50, LINE_PATTERN),
    ],
    ids=["code points", "words", "lines"],
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, infilling):
    rows = [
        *enumerate(TEXTS * 6, -9),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
        (2, "é🫠 x\n" * 400_000),
    ]
    result_df = restore_order(
        fill_in_middle(spark.createDataFrame(rows, SCHEMA), infilling), infilling
    ).drop("text")
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    assert_rows_equal(
        result_df,
        [
            (doc_id, *expected_infilling(doc_id, text, infilling), text or "")
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=sentinels)
