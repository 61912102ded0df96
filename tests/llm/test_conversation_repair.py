"""Test conversation repair. All conversations and their defects are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from strandloom.llm import conversation_repair
from strandloom.llm.conversation_repair import repair_conversations
from strandloom.llm.turn_edits import (
    AFTER_ASSISTANT,
    DOOMED,
    END,
    START,
    EditCosts,
    TurnEditPlanner,
)
from tests.llm.repairs import find_min_cost_repair, sort_turns
from tests.llm.support import TABLE_SCHEMAS

SCHEMA = TABLE_SCHEMAS["conversations"]
LOW_INSERT_COSTS = EditCosts(rerole=3, delete=3, insert=1, truncated=1)


def make_corrupted_conversation(seed, n_turns):
    rng, turns = random.Random(seed), []
    for turn in range(n_turns):
        role = rng.choice(
            [
                *[["user", "assistant"][turn % 2]] * 8,
                "user",
                "system",
                "agent",
                "User",
                "",
                None,
            ]
        )
        text = rng.choice(
            [*[f"é {turn}?\n"] * 8, f"cut {turn}", "Again.", " \t\x0b", "a. ", None]
        )
        turns += [
            (rng.choice([*[turn] * 12, turn - 1, None]), role, text)
        ] * rng.choice([0, 2, *[1] * 8])
    return turns


def create_conversations_df(spark, conversations):
    return spark.createDataFrame(
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), LOW_INSERT_COSTS, EditCosts(1, 1, 1, 0)]
)
def test_finds_min_cost_edit_script_with_lexicographic_tie_break(costs):
    planner = TurnEditPlanner(costs)
    for codes in (
        combination
        for n_rows in range(6)
        for combination in product("suaxU" + DOOMED, repeat=n_rows)
    ):
        rows = [
            (code.lower(), "" if code == DOOMED else f"{n}{'.' * code.islower()}")
            for n, code in enumerate(codes)
        ]
        assert (
            planner.script("".join(codes) + END, START, AFTER_ASSISTANT)[:2]
            == find_min_cost_repair(rows, costs)[:2]
        )


def test_repaired_turns_are_renumbered_and_include_insertions(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH_BITS", 1)
    conversations = {
        n: make_corrupted_conversation(n, 1 + n % 9) for n in range(80)
    } | {-1: [(7, "system", "Be brief.")]}
    turns = repair_conversations(
        create_conversations_df(spark, conversations), LOW_INSERT_COSTS
    ).turns
    expected = {
        conv_id: find_min_cost_repair(sort_turns(conv_turns), LOW_INSERT_COSTS)[2]
        for conv_id, conv_turns in conversations.items()
    }
    rows = sorted(turns.collect(), key=lambda row: row[:2])
    assert [row[:4] for row in rows] == sorted(
        (conv_id, n, *row)
        for conv_id in conversations
        for n, row in enumerate(expected[conv_id])
    )
    assert [row[2:] for row in rows[:2]] == [
        ("system", "Be brief.", "K", 7),
        ("user", "", "I", None),
    ]


def test_skewed_conversation_is_distributed_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(0, 8_000, numPartitions=8).selectExpr(
        "1 conv_id", "0 turn", "'user' role", "'Hi.' text"
    )
    rows_per_file = (
        conversation_repair._assign_positions(skewed_df)
        .groupBy(input_file_name())
        .count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] <= 2_000


def test_empty_input_returns_empty_tables(spark):
    assert [
        df.count() for df in repair_conversations(create_conversations_df(spark, {}))
    ] == [0, 0]
