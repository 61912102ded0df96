"""Detect credentials in documents with three regex rules, plus a conditional random field (CRF) for what they miss.

The tagger is fitted on a bounded sample and broadcast, with a fixed size of 9 MB. Scanning is a single shuffle-free
pass that scores every token of every text and selects the best tag sequence with Viterbi decoding.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence, xxhash64

from strandloom.llm.columns import content_hash, null_to_empty
from strandloom.llm.crf import OUTSIDE, Crf, fit_crf, viterbi
from strandloom.llm.ragged import Ragged, broadcast_model, apply_arrow_kernel
from strandloom.llm.secret_examples import plant_secrets
from strandloom.llm.token_features import N_TEMPLATES, TEMPLATE_SIZE, Tokens
from strandloom.session import get_shuffle_partitions

# Default limit on the number of training texts. Each text contributes only a few token windows, so fitting uses 14 KB
# of memory per text regardless of text length.
MAX_EXAMPLES = 2_000
WINDOWS_PER_TEXT = 6
WINDOW_TOKENS = 32


class Rule(NamedTuple):
    """A regex whose capture group is a secret if at least `min_chars` long. Shorter matches still consume input."""

    kind: str
    pattern: str
    min_chars: int


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 16),
    Rule("hex", r"([0-9a-f]{32,})", 32),
)
TAGGER_KIND = "tagged"

_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def _find_rule_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for kind, pattern, min_chars in RULES:
        # Prefilter with Arrow's regex matcher, which is much faster but only reports which texts match.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ).tolist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_chars
            ]
    return spans_by_row


def predict_spans(texts: pa.Array, tagger: Crf) -> Iterator[tuple[int, int, int]]:
    """Return the row index and the start and end offsets, in code points, of each secret the tagger predicts."""
    tokens = Tokens(Ragged.of(texts))
    emissions = tagger.emissions(tokens.features())
    emissions[~tokens.on_line(np.ones(len(tokens.places), bool)), OUTSIDE + 1 :] = (
        -np.inf
    )
    return tokens.spans(viterbi(emissions, tagger.transitions))


def _select_training_windows(text: str, spans: list[dict]) -> tuple[bytes, bytes]:
    """Return features and tags for a text's most informative windows: those with secrets, digits or assignments."""
    tokens = Tokens(Ragged.of(pa.array([text])))
    byte_bounds = np.array(
        [
            [len(text[: span[field]].encode()) for span in spans]
            for field in ("start", "end")
        ],
        np.int64,
    )
    tags = tokens.tags(*byte_bounds)
    data = tokens.texts.values
    has_indicator_char = np.logical_or.reduceat(
        np.isin(data, list(b"0123456789=:_")), tokens.starts
    )
    token_indices = np.minimum(
        np.arange(-(-len(tags) // WINDOW_TOKENS) * WINDOW_TOKENS), len(tags) - 1
    )
    token_indices = token_indices.reshape(-1, WINDOW_TOKENS)
    is_informative = ((tags != OUTSIDE) | tokens.on_line(has_indicator_char))[
        token_indices
    ].any(axis=1)
    token_indices = token_indices[
        np.argsort(~is_informative, kind="stable")[:WINDOWS_PER_TEXT]
    ]
    features = np.stack(
        [feature[token_indices] for feature in tokens.features()], axis=-1
    )
    return features.astype(np.int32).tobytes(), tags[token_indices].tobytes()


def _sample_distinct_texts(df: DataFrame, max_examples: int) -> tuple[DataFrame, int]:
    """Sample up to `max_examples` distinct texts by their hash `key`. Return one row per text, and the sample size."""
    keyed_df = df.withColumn("key", content_hash("text"))
    keys = (
        keyed_df.select("key").distinct().orderBy("key").limit(max_examples).toArrow()
    )
    sample_df = keyed_df.join(broadcast(df.sparkSession.createDataFrame(keys)), "key")
    return sample_df.dropDuplicates(["key"]), len(keys)


def _fit_tagger(examples: DataFrame) -> Crf:
    def extract_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = map(
            _select_training_windows,
            texts.to_pylist(),
            (row_spans or [] for row_spans in spans.to_pylist()),
        )
        return pa.array(
            list(rows), pa.struct({"features": pa.binary(), "tags": pa.binary()})
        )

    windows = examples.select(
        apply_arrow_kernel(
            extract_windows, "features binary, tags binary", "text", "secret_spans"
        ).alias("own")
    )
    windows = (
        windows.select("own.*")
        .toArrow()
        .sort_by([("features", "ascending"), ("tags", "ascending")])
    )
    features = Ragged.of(windows["features"].combine_chunks(), np.int32).values.reshape(
        -1, WINDOW_TOKENS, N_TEMPLATES
    )
    tags = Ragged.of(windows["tags"].combine_chunks()).values.reshape(-1, WINDOW_TOKENS)
    return fit_crf(features, tags, N_TEMPLATES * TEMPLATE_SIZE)


def fit_secret_tagger(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Crf:
    """Fit a tagger on up to `max_examples` distinct `text` values, labelled by `secret_spans` with `start` and `end`.

    Null texts and null span lists are treated as empty. A tagger fitted on no text predicts no secrets.
    """
    return _fit_tagger(
        _sample_distinct_texts(
            labelled_df.select(null_to_empty("text").alias("text"), "secret_spans"),
            max_examples,
        )[0]
    )


def fit_tagger_without_labels(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Crf:
    """Fit a tagger on `max_examples` corpus texts injected with synthetic secrets and hard negatives.

    Matches of the `RULES` are also labelled as secrets, and everything else as non-secret. A smaller corpus is
    oversampled, with different secrets in each copy. An empty table yields a tagger that predicts no secrets.
    """

    def generate_examples(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        texts, spans = zip(
            *map(plant_secrets, texts.to_pylist(), seeds.to_pylist()), strict=True
        )
        texts = pa.array(texts, pa.string())
        all_spans = [
            [(TAGGER_KIND, *span) for span in synthetic_spans] + rule_spans
            for synthetic_spans, rule_spans in zip(
                spans, _find_rule_spans(texts), strict=True
            )
        ]
        return pa.StructArray.from_arrays(
            [texts, pa.array(all_spans, _SPANS_ARROW_TYPE)], ["text", "secret_spans"]
        )

    sample_df, n_texts = _sample_distinct_texts(
        documents.select(null_to_empty("text").alias("text")), max_examples
    )
    oversampled_df = sample_df.withColumn(
        "copy", explode(sequence(lit(1), lit(max_examples // max(n_texts, 1))))
    )
    seeded_df = oversampled_df.select("text", xxhash64("key", "copy").alias("seed"))
    repartitioned_df = seeded_df.repartition(
        min(get_shuffle_partitions(documents.sparkSession), max_examples // 100 + 1),
        "seed",
    )
    example_col = apply_arrow_kernel(
        generate_examples, f"text string, secret_spans {_SPANS_SCHEMA}", "text", "seed"
    )
    return _fit_tagger(
        repartitioned_df.select(example_col.alias("example")).select("example.*")
    )


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans in start order, dropping tagger spans that are fully contained in an earlier span."""
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGER_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def find_secrets(
    documents: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Add `secret_spans`: each secret's `kind`, `start` and `end`, in code points, ordered by start and then by rule.

    Every match of the `RULES` is included with its rule's kind, even if matches overlap. Tagger spans have the kind
    `tagged` and are dropped only when fully contained in a rule span. A null or empty text has no spans. Rows are
    scanned independently, so duplicate rows get identical spans.

    An assignment's span covers only its value, which is the part to redact. With `whole_matches` it starts at the key.
    """
    broadcast_tagger = broadcast_model(documents, tagger)

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_rule_spans(texts, whole_matches)
        for row, start, end in predict_spans(texts, broadcast_tagger.value):
            spans_by_row[row].append((TAGGER_KIND, start, end))
        return pa.array(
            [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row],
            _SPANS_ARROW_TYPE,
        )

    return documents.withColumn(
        "secret_spans", apply_arrow_kernel(scan, _SPANS_SCHEMA, "text")
    )


def redact_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Add `redacted_text`, replacing each run of overlapping `secret_spans` with one `mask`. Null text becomes empty."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(redact_text, texts.to_pylist(), spans.to_pylist())), pa.string()
        )

    return scanned_df.withColumn(
        "redacted_text",
        apply_arrow_kernel(
            redact_batch, "string", null_to_empty("text"), "secret_spans"
        ),
    )
