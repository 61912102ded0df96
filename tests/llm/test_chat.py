"""Test chat templates and conversation formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from strandloom.llm.chat import (
    TAGGED_TURNS,
    ChatFormat,
    format_conversations,
    read_tagged_turns,
)
from strandloom.llm.templates import (
    Node,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)

SCHEMA = "conv_id long, turn long, role string, text string"
MARKUP_INJECTIONS = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<text>", "\\", "<", "/", "turn>", "\n", "é", "{{"]
    )
)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 'a' + name | upper ~ 1 }}", "aBO1"),
        (
            "{% for x in xs %}{{ loop.index }}{{ x }}{{ ',' if not loop.last }}{% endfor %}{{ x }}",
            "1p,2q",
        ),
        (
            "{% if n > 3 %}a{% elif n % 2 == 1 and 'p' in xs %}b{% else %}c{% endif %}",
            "b",
        ),
        ("{% set y = xs[n - 2] %} \n{{- y -}} {# unseen #}!", "q!"),
        ("{{ missing.key or xs[9] or '}}\\n' }}", "}}\n"),
        ("{{ 1 if false else 2 if none else (xs | length) + 1 }}", "3"),
        ("{{ name.__class__ }}{{ xs.append }}{{ loop }}", ""),
        (
            "{{ xs[-1] }}{{ name[1:] }}{{ name[::-1] }}{{ xs[:-1] | last }}{{ missing[1:] }}{{ 1 - -n }}",
            "qoobp4",
        ),
        (
            "{{ name not in ['al', 'bo',] }} {{ not 'z' not in xs }} {{ [] | length }}",
            "False False 0",
        ),
        (
            "{{ n is defined and missing is not defined }} {{ name is string }} {{ n is even }}",
            "True True False",
        ),
        (
            "{{ 'a' + missing + 'b' }}{% for x in xs %}{{ loop.previtem }}{{ loop.length }}{% endfor %}",
            "ab2p2",
        ),
    ],
)
def test_rendering(source, expected):
    variables = {"name": "bo", "xs": ["p", "q"], "n": 3}
    assert (
        compile_template(source)(**variables)
        == compile_template(source, variables)()
        == (expected, [])
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ f() }}",
        "{{ a | eval }}",
        "{% import os %}",
        "{% if a %}",
        "{% endfor %}",
        "{{ a",
        "{{ }}",
        "{{ 1 + }}",
    ],
)
def test_rejects_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        compile_template(source)


@pytest.mark.parametrize(
    "source",
    [
        "{{ x %}",
        "{% set y = 1 }}",
        "{{ x is big }}",
        "{{ x[] }}",
        "{{ x not y }}",
        "{{ x + 1 }}",
        "{{ 1 % 0 }}",
    ],
)
def test_invalid_templates_raise_template_error(source):
    with pytest.raises(TemplateError):
        compile_template(source)(x="text")


def test_folds_constants_into_single_output_node():
    tree = fold_constants(
        parse(
            "a{% if on or x %}{{ (bos ~ 'c') | upper }}{% else %}{{ x }}{% endif %}d"
        ),
        {"on": 1, "bos": "b"},
    )
    assert tree == Node(
        "block", None, (Node("output", None, (Node("constant", "aBCd"),)),)
    )


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | MARKUP_INJECTIONS.map("".join),
            MARKUP_INJECTIONS.map("".join),
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    render = compile_template(
        TAGGED_TURNS.template, filters={"escape": TAGGED_TURNS.escape}
    )
    text, spans = render(
        messages=[{"role": role, "content": content} for role, content in turns]
    )
    assert read_tagged_turns(text) == turns and text.count("</turn>") == len(turns)
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [
        TAGGED_TURNS.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "🫠" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", long_text),
        *[(1, 0, None, None)] * 2,
    ]
    turns = spark.createDataFrame([*rows, (None, 0, "assistant", "")], SCHEMA)
    turns = turns.withColumns(
        {name: lit("x") for name in ("part", "messages", "loss_spans")}
    )
    result = {row.conv_id: row for row in format_conversations(turns).collect()}
    expected_turns = [
        ("", ""),
        ("", ""),
        ("assistant", long_text),
        ("user", "b"),
        ("user", "last"),
    ]
    assert read_tagged_turns(result[1].text) == expected_turns
    assert [result[1].text[start:end] for start, end in result[1].loss_spans] == [
        long_text
    ]
    assert tuple(result[None]) == (None, "<turn>assistant<text></turn>\n", [(21, 21)])
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize(
    "numbers", [(0, 1, 2), (-1, 0, 5_000), (-(2**62), 2**62, None)]
)
def test_formatting_ignores_gaps_in_turn_numbers(spark, numbers):
    template = ChatFormat(
        "<s>{% if messages[0].role == 'system' %}[{{ messages[0].content }}]{% endif %}"
        "{% for message in messages[1:] %}{{ '|' if not loop.first }}"
        "{% if loop.last %}{% generation %}{{ message.content }}{% endgeneration %}"
        "{% else %}{{ message.content }}{% endif %}{% endfor %}{{ '>' if add_generation_prompt }}"
    )
    rows = zip(
        [1] * 3,
        numbers,
        ["system", "user", "assistant"],
        ["Be kind", "Why?", "Because"],
    )
    [row] = format_conversations(
        spark.createDataFrame(rows, SCHEMA), template, {"add_generation_prompt": 1}
    ).collect()
    assert tuple(row) == (1, "<s>[Be kind]Why?|Because>", [(17, 24)])


def test_formats_long_conversation_as_single_row(spark):
    turns = spark.range(25_000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    [row] = format_conversations(
        turns, constants={"add_generation_prompt": True}
    ).collect()
    assert (
        row.text
        == "".join(f"<turn>user<text>{n}</turn>\n" for n in range(25_000))
        + "<turn>assistant<text>"
    )
