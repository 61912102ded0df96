"""Synthetic texts and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter

import numpy as np

from strandloom.llm.columns import WORD

SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": f"{SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Synthetic texts covering edge cases that can occur in a corpus.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\x00b \x00",
    "non\u00a0breaking\u2003space\u0085here\x1c",
    "Ünïcödé 日本語のテキスト 🫠 é ▁mark",
    "<s> </s> <unk> <0x41> it's  'll\n\n x ",
    "z" * 3000,
    " " * 700 + "x",
    "ab " * 1500,
]


def generate_prose(seed, n_words):
    """Generate synthetic sentences with stop words at roughly their natural frequency."""
    rng = random.Random(seed)
    syllables = "ba ko ri mu sel tan vo pre lin dor fa ges hu ne wi".split()

    def random_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that with".split())
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(
        random_word() + rng.choice([".", ",", ".\n", *[""] * 20])
        for _ in range(n_words)
    )


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def split_words(text):
    return re.findall(WORD, text or "")


def decode_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


def positions_to_spans(positions):
    """Merge a set of integer positions into maximal half-open spans."""
    starts, ends = (
        sorted(p + offset for p in positions if p + step not in positions)
        for step, offset in ((-1, 0), (1, 1))
    )
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def find_repeated_window_positions(texts, width):
    windows = [sliding_windows(tuple(split_words(text)), width) for text in texts]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            n + k
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(width)
        }
        for doc_windows in windows
    ]


def find_duplicate_passage_positions(texts, width):
    """Return each text's byte positions covered by a window seen in an earlier text. `texts` must be sorted by id."""
    seen, duplicate_positions = set(), []
    for text in texts:
        windows = sliding_windows((text or "").encode(), width)
        starts = {start for start, window in enumerate(windows) if window in seen}
        duplicate_positions.append(
            {
                pos
                for span in positions_to_spans(starts)
                for pos in range(span["start"], span["end"] + width - 1)
            }
        )
        seen.update(windows)
    return duplicate_positions


def build_shingles(text, size):
    words = tuple(word.encode().lower() for word in split_words(text))
    return set(sliding_windows(words, size) or ([words] if words else []))


def find_connected_components(texts, size):
    shingle_sets, labels = [build_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if (
                left
                and labels[a] != labels[b]
                and 100 * len(left & right) >= 80 * len(left | right)
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels
