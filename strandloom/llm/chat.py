"""Render conversations as training text, with the spans that the loss is taken on."""

import re
from collections.abc import Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from strandloom.llm.columns import null_to_empty
from strandloom.llm.ragged import apply_arrow_kernel
from strandloom.llm.templates import compile_template

# The conversations that are held as Python objects at once.
ROWS_PER_BATCH = 256

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_TYPE = pa.struct(
    {"conv_id": pa.int64(), "text": pa.string(), "loss_spans": _SPANS_TYPE}
)
_PARSED_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss": pa.string(),
    }
)


class ChatFormat:
    """A template over `messages`, each with a `role` and a `content`, and the control strings that it marks them with.

    The template's filter `escape` doubles each backslash and puts one after the first character of each control
    string. So no text can forge a marker, and `unescape` gives the text back.
    """

    def __init__(self, template: str, control_strings: tuple[str, ...] = ()):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        self.template = template
        openings = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._needs_backslash = re.compile("|".join([r"\\", *openings]))

    def escape(self, text: str | None) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text or "")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


TAGGED_TURNS = ChatFormat(
    """
    {%- for message in messages -%}
        <turn>{{ message.role | escape }}<text>
        {%- if message.role == "assistant" -%}
            {% generation %}{{ message.content | escape }}{% endgeneration %}
        {%- else -%}
            {{ message.content | escape }}
        {%- endif -%}
        </turn>{{ "\\n" }}
    {%- endfor -%}
    {%- if add_generation_prompt %}<turn>assistant<text>{% endif -%}
    """,
    control_strings=("<turn>", "<text>", "</turn>"),
)


def read_tagged_turns(text: str) -> list[tuple[str, str]]:
    """The role and content of each turn of a text in the format `TAGGED_TURNS`."""
    turns = re.findall(r"(?s)<turn>(.*?)<text>(.*?)</turn>\n", text)
    return [
        (ChatFormat.unescape(role), ChatFormat.unescape(content))
        for role, content in turns
    ]


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """From rows of `conv_id`, `turn`, `role` and `text` to one of `conv_id`, `text` and `loss_spans` per conversation.

    `loss_spans` are the half-open spans, in code points, of the template's generation blocks. `constants`, such as
    `add_generation_prompt`, are folded into the template when it is compiled, which is before any job runs.

    A template may look at any message from anywhere, and its result is one text, so like any text a conversation must
    fit in a task. Turns go by `turn`, whatever its gaps, with null last, then by role and text. A repeated row is a
    turn each time, a null role or text is empty, the rows without a `conv_id` are one conversation, and other columns
    are ignored.
    """
    constants = {"add_generation_prompt": False, **(constants or {})}
    render = compile_template(
        chat_format.template, constants, {"escape": chat_format.escape}
    )

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, own in groupby(rows, itemgetter(0)):
            messages = [
                {"turn": turn, "role": role, "content": content}
                for _, turn, role, content in own
            ]
            yield conv_id, *render(messages=messages)

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for done in batched(rendered(batches), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(done, _FORMATTED_TYPE))

    ids = [col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    messages = turns.select(
        *ids, null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    ).repartition("conv_id")
    in_order = messages.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "role", "text"
    )
    return in_order.mapInArrow(
        render_all,
        "conv_id long, text string, loss_spans array<struct<start:long,end:long>>",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add what each `text` in the format `TAGGED_TURNS` says: its `turns`, and the `loss_text` under its spans."""

    def said(text: str, spans: list[dict]) -> tuple[list[tuple[str, str]], str]:
        learned = (
            ChatFormat.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        return read_tagged_turns(text), "".join(learned)

    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(said, texts.to_pylist(), spans.to_pylist())), _PARSED_TYPE
        )

    both = apply_arrow_kernel(
        read,
        "turns array<struct<role:string,text:string>>, loss string",
        "text",
        "loss_spans",
    )
    parts = {"turns": col("turns.turns"), "loss_text": col("turns.loss")}
    return formatted.withColumn("turns", both).withColumns(parts)
