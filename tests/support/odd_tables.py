"""Generate a small dataset of edge-case rows. All names, sequences and malformed records are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from strandloom.plans.warehouse import TABLE_SCHEMAS
from tests.support.biology import CODON_TABLE, mirror

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
ADAPTER = "CTGTCTCTTATACACATCT"

# The Kelvin sign and the long s map to ASCII letters under case conversion.
EDGE_CASE_CHARACTERS = [
    "\u212a",
    "\u017f",
    "\u00df",
    "\U0001f9ec",
    "\u2028",
    "\u00a0",
    ".",
    " ",
    "x",
    "N",
    "r",
    "-",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " lead",
    "trail ",
    "a\tb c",
    "two\nlines",
    "caf\u00e9 \U0001f9ec",
    "#50%;a=b&c,d",
    '"q" \\',
]
LOCATIONS = [
    "3..9",
    "<1..>20",
    "42",
    "7^8",
    "0..5",
    "complement(<3..>12)",
    "ZQ_1.1:5..9",
    "complement(AB12.3:15..19)",
    "join(2..7,13..18)",
    "join(30..40,1..4)",
    "order(1,5..6,9)",
    "bond(5,29)",
    "complement(join(2..7,13..18))",
    "join(complement(2..7),complement(13..18))",
    "join(complement(2..7),13..18)",
    "join(complement(join(1..2,4..5)),complement(order(7,9)))",
    "join(complement(join(1..2,4..5)),8..9)",
    "complement(join(complement(1..2),4..5))",
    "4000000000..5000000000",
    "join(?,?)",
    "unknown",
    "",
]


class _DataGenerator(random.Random):
    def bases(self, length, gc=0.5):
        return "".join(self.choices("GCAT", [gc, gc, 1 - gc, 1 - gc], k=length))

    def gene(self, n_codons):
        return (
            "ATG"
            + "".join(
                self.choices(
                    [codon for codon in CODON_TABLE if CODON_TABLE[codon] != "*"],
                    k=n_codons,
                )
            )
            + "TAA"
        )

    def changed(self, text, n_substitutions, characters="ACGT"):
        letters = list(text)
        for position in self.sample(range(len(text)), min(n_substitutions, len(text))):
            letters[position] = self.choice(characters)
        return "".join(letters)

    def quality(self, length):
        return "".join(self.choices("@+!45?I~", [2, 2, 1, 1, 1, 3, 9, 1], k=length))

    def rarely(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def residues(self, alphabet):
        letters = {"RNA": "acguACGUn", "PROTEIN": "ACDEFGHIKLmnpq*-"}.get(
            alphabet, "acgtACGTnry-"
        )
        text = "".join(self.choices(letters, k=self.choice([0, 1, 59, 60, 61, 130])))
        return self.rarely(
            text, [self.changed(text, 1, EDGE_CASE_CHARACTERS + ["t", "7"])], 0.08
        )

    def moment(self, offset_seconds):
        return self.rarely(
            BASE_TIMESTAMP
            + timedelta(
                seconds=self.choice(offset_seconds), microseconds=self.choice([0, 0, 1])
            ),
            [None],
        )


def _wrap_text(text, width):
    return [text[start : start + width] for start in range(0, len(text), width)]


def _generate_fastq_file(invent, number, alphabet):
    width = 7 if number % 4 == 1 else 1_000
    lines = []
    for index in range(40 if number < 2 else invent.randint(1, 6)):
        header = invent.rarely(
            f"r{index}/1 lane {number}", ["", " x", "a\tb c", "caf\u00e9 ", "@@"], 0.3
        )
        sequence = invent.changed(
            invent.bases(invent.choice([0, 1, 7, 8, 15, 70])),
            invent.rarely(0, [1]),
            EDGE_CASE_CHARACTERS + ["@"],
        )
        quality = invent.quality(len(sequence))
        lines += [
            "@" + header,
            *(_wrap_text(sequence, width) or [""]),
            invent.rarely("+", ["+" + header], 0.3),
        ]
        lines += _wrap_text(quality, width) or [""]
    if number > 5:
        line_idx = invent.randrange(len(lines))
        lines[line_idx : line_idx + 1] = invent.choice(
            [
                [],
                [lines[line_idx] + "x"],
                [lines[line_idx][:-1] + " "],
                ["", lines[line_idx]],
            ]
        )
    return lines[:-1] if number == 5 else lines


def _generate_fasta_file(invent, number, alphabet):
    headers = [
        "",
        " s1  two\t",
        "a\tb",
        ">x",
        "gb|X1.2|",
        "gi|7|sp|P1|N_1 d",
        "gi|7|x",
        "a|b|c|d",
        "|b|c",
        "db|.1|",
        "a\u2028b c",
    ]
    lines = invent.choice([[], [], [""], ["; a banner", ""], ["acgt"]])
    for index in range(30 if number == 0 else invent.randint(1, 6)):
        lines.append(
            invent.rarely(">", ["\r>"], 0.05)
            + invent.rarely(f"s{index} made up", headers, 0.6)
        )
        lines += _wrap_text(
            invent.residues(alphabet), invent.choice([10, 60, 500])
        ) + invent.rarely([], [[""], [" \t"]])
    return lines


def _generate_feature_table(invent, prefix):
    lines = invent.rarely([], [[prefix.ljust(21) + "9..99"]])
    for _ in range(invent.randint(0, 5)):
        first_line, *continuation_lines = _wrap_text(
            invent.choice(LOCATIONS), invent.choice([6, 58])
        ) or [""]
        key = invent.choice(["gene", "CDS", "CDS", "cds", "5'UTR", "sixteen_letters!"])
        lines.append(prefix.ljust(5) + key.ljust(16) + first_line)
        qualifiers = invent.choice(
            [[], ['/gene="g1"'], ['/note="see 77..88', "// ORIGIN", '99,100"']]
        )
        lines += [
            prefix.ljust(21) + text for text in continuation_lines + qualifiers
        ] + invent.rarely([], [[prefix]])
    return lines


def _generate_flat_record(invent, alphabet, embl):
    name = invent.rarely(f"seq{invent.randint(1, 40)}", ["", "semi;colon"], 0.06)
    description_lines = invent.choice(
        [
            [],
            [""],
            ["Made up."],
            [f"{name} again", " on two  lines. "],
            ["", "late start"],
        ]
    )
    residues = invent.residues(alphabet)
    sequence_lines = [
        " ".join(_wrap_text(line, 10))
        for line in _wrap_text(residues.replace("u", "t"), 60)
    ]
    feature_table = _generate_feature_table(invent, "FT" if embl else "")
    has_sequence_block = invent.random() > 0.1
    terminator = invent.rarely(["//"], [[], ["// x", "junk"]])
    if embl:
        sequence_block = [
            "SQ   Sequence 9 BP;",
            *(f"     {line}   60" for line in sequence_lines),
        ]
        return [
            f"ID   {name}; SV 1",
            "XX",
            *("DE   " + text for text in description_lines),
            "FH",
            *feature_table,
            *sequence_block * has_sequence_block,
            *terminator,
        ]
    definition = [
        ("DEFINITION  " if index == 0 else " " * 12) + text
        for index, text in enumerate(description_lines)
    ]
    sequence_block = [
        "ORIGIN      here",
        *(f"       61 {line}" for line in sequence_lines),
    ]
    comment = ["COMMENT     about", "            ORIGIN and LOCUS //"]
    return [
        f"LOCUS       {name}",
        *definition,
        *comment,
        "FEATURES             Location/Qualifiers",
        *feature_table,
        *sequence_block * has_sequence_block,
        *terminator,
    ]


def _generate_flat_file(invent, number, alphabet, embl):
    lines = invent.choice([[], [], ["A release banner", "//", ""]])
    for index in range(12 if number == 0 else 4):
        # Most records use the same seed in both formats, so their GenBank and EMBL versions match.
        lines += _generate_flat_record(
            _DataGenerator(invent.rarely(100 * number + index, [invent.random()], 0.2)),
            alphabet,
            embl,
        )
    return lines


def _generate_deliveries(invent):
    file_generators = {
        "FASTQ": _generate_fastq_file,
        "FASTA": _generate_fasta_file,
        "GENBANK": lambda *args: _generate_flat_file(*args, embl=False),
        "EMBL": lambda *args: _generate_flat_file(*args, embl=True),
    }
    tables = {
        "seq_files": [
            (999, "no lines", "FASTQ", "DNA", 1, BASE_TIMESTAMP + timedelta(days=170))
        ]
    }
    for first_id, (file_format, generate_file) in zip(
        (-3, 100, 2**40, 300), file_generators.items(), strict=True
    ):
        rows = tables[f"{file_format.lower()}_lines"] = []
        for number in range(14):
            alphabet = [*["DNA", "RNA", "PROTEIN", "DNA"] * 3, "dna", None][number]
            arrived_at = BASE_TIMESTAMP + timedelta(
                days=invent.choice([1, 31, 59]), seconds=invent.choice([-1, 0])
            )
            if number != 11:
                tables["seq_files"].append(
                    (
                        first_id + number,
                        "same name.txt",
                        file_format,
                        alphabet,
                        None,
                        arrived_at,
                    )
                )
            line_ending, line_no = invent.rarely("", ["\r"], 0.3), -5
            for line in generate_file(invent, number, alphabet):
                line_no += invent.choice([1, 1, 1, 9])
                rows.append((first_id + number, line_no, line + line_ending))
        rows += [
            (first_id + 50, 2 * line_no, line + "\r")
            for file_id, line_no, line in rows
            if file_id == first_id
        ]
    return tables


def _generate_sequences(invent):
    chromosome = "".join(
        invent.choice([mirror, str])(invent.gene(invent.randint(40, 160)))
        + invent.bases(20)
        for _ in range(8)
    )
    contaminant = invent.bases(160)
    region = invent.bases(2_000)
    sequences = [
        chromosome,
        invent.changed(chromosome, 12),
        mirror(chromosome).lower(),
        region[:300],
        region[:300],
        region[:99],
    ]
    sequences += [
        invent.choice([mirror, str])(region[start : start + 220])
        for start in range(200, 1_700, 120)
    ]
    sequences += [invent.bases(150) + contaminant + invent.bases(150) for _ in range(5)]
    sequences += [
        "G" * 260,
        "AT" * 90,
        "GAATTC" * 30 + "tataaaagCCaaaaaGGC",
        "ACGT" + "N" * 9 + "A" + "Nn" * 90,
        "acg",
        "",
        None,
    ]
    sequences += [
        invent.changed(invent.gene(70), 2, [char]) for char in EDGE_CASE_CHARACTERS
    ]
    records = [
        ("DNA", sequence, invent.choice([None, "middling"])) for sequence in sequences
    ]
    records += [
        ("DNA", invent.bases(400, gc), taxon)
        for gc, taxon in [(0.2, "poor"), (0.8, "rich"), (0.65, "")] * 7
    ]
    records += [
        (alphabet, invent.residues(alphabet), None)
        for alphabet in ["RNA", "PROTEIN", "DNA", "dna", None] * 4
    ]
    rows = []
    for index, (alphabet, sequence, taxon) in enumerate(records):
        name = (
            f"seq{index}"
            if index < 12
            else invent.rarely(
                f"seq{index}", [*EDGE_CASE_TEXTS, *["seq5", "seq20"] * 5], 0.3
            )
        )
        description = invent.rarely(f"{name} made up", EDGE_CASE_TEXTS, 0.4)
        rows.append(
            (
                3 * index - 7,
                name,
                description,
                alphabet,
                sequence,
                invent.choice([None, 5, 3_000_000_000]),
                taxon,
            )
        )
    return rows


def _generate_features(invent, sequences):
    feature_types = [
        "gene",
        "gene",
        "CDS",
        "CDS",
        "variation",
        "repeat_region",
        "tRNA",
        "GENE",
        "",
        None,
    ]
    rows = []
    for index in range(400):
        parent = invent.choice(
            [
                "seq0",
                "seq0",
                "huge",
                invent.choice(sequences)[1],
                invent.choice(sequences)[1],
            ]
        )
        scale = 2**26 if parent == "huge" else 10 if parent == "seq0" else 1
        start = invent.randint(0, 120) * scale
        end = start + invent.choice([1, 1, 2, 9, 60, 3 * scale, 7 * scale])
        start, end = invent.rarely(
            (start, end),
            [(None, end), (start, None), (end, start), (start, start), (-1, end)],
        )
        strand = invent.choice(
            ["FORWARD", "REVERSE", "REVERSE", "INDEPENDENT", "UNKNOWN", "reverse", None]
        )
        rows.append(
            (
                index - 9,
                parent,
                invent.choice(EDGE_CASE_TEXTS),
                invent.choice(feature_types),
                start,
                end,
                strand,
                invent.choice(EDGE_CASE_TEXTS),
            )
        )
    duplicates = [(1_000 + index, *row[1:]) for index, row in enumerate(rows[:30])]
    return [
        *rows,
        *duplicates,
        (2**62, "huge", "whole", "source", 0, 2**62, "FORWARD", None),
    ]


def _generate_reads(invent, sequences):
    references = [
        row[4].upper()
        for row in sequences
        if row[3] == "DNA" and len(row[4] or "") > 150
    ]
    reads = ["G" * 70] * 12 + [
        invent.bases(45) * 5,
        "AT" * 40,
        "ACGT" * 20,
        None,
        "",
        "acgt",
        ADAPTER + "G" * 40,
    ]
    for _ in range(160):
        reference = invent.choice(references)
        length = invent.choice([59, 60, 61, 76, 76, 101, 150])
        start = invent.choice(
            [0, len(reference) - length, invent.randint(0, len(reference) - length)]
        )
        read = invent.changed(
            reference[start : start + length],
            invent.choice([0, 0, 0, 1, 2, 3]),
            [*"ACGTACGT", "N", "\u017f"],
        )
        read = invent.rarely(
            read,
            [read[:45] + ADAPTER[:n] for n in (7, 8, 12, 19)]
            + [read[:35] + ADAPTER * 2],
            0.2,
        )
        reads += [invent.choice([mirror, str, str, str.lower])(read)] * invent.choice(
            [1, 1, 3]
        )
    rows = []
    for index, read in enumerate(reads):
        quality = invent.quality(len(read or ""))
        quality = invent.rarely(
            quality,
            [
                None,
                quality[1:],
                quality[1:] + " ",
                quality[1:] + "\u00e9",
                quality[9:] + "!4" * 4 + "#",
            ],
        )
        name = invent.rarely(
            f"t{invent.randint(0, 60)}/{invent.randint(1, 2)}",
            [*EDGE_CASE_TEXTS, "/1", "t1/3"],
            0.2,
        )
        rows.append(
            (
                index - 4,
                invent.choice([1, 1, 1, 2, 3, 4, 77, None]),
                name,
                invent.choice(EDGE_CASE_TEXTS),
                "DNA",
                read,
                1,
                quality,
            )
        )
    return rows


def _generate_overlapping_mates(invent):
    """Generate 50-base paired-end reads covering short fragments, borderline overlaps and repeats."""
    rows = []
    for index, fragment in enumerate(
        [*map(invent.bases, (19, 20, 35, 50, 64, 80, 81)), "AC" * 35, "G" * 70]
    ):
        for mate, read in enumerate([fragment, mirror(fragment).lower()], 1):
            read = invent.changed(
                (read + invent.bases(50))[:50], index % 3, [*"ACGTRn", "\u017f"]
            )
            rows.append(
                (
                    10_000 + len(rows),
                    None,
                    f"m{index}/{mate}",
                    None,
                    "DNA",
                    read,
                    1,
                    invent.quality(50),
                )
            )
    return rows


def _generate_strain_reads(invent, reference):
    """Generate reads from a strain with a substitution, a deletion and an insertion every 150 bases.

    Includes both pure samples and a sample mixed with reads from the reference.
    """
    segments = [
        reference[start : start + 150] for start in range(0, len(reference) - 149, 150)
    ]
    strain = "".join(
        seg[:25] + "AC"[seg[25] == "A"] + seg[26:75] + seg[78:125] + "GA" + seg[125:]
        for seg in segments
    )
    rows = [(-1, 1, None, None, None, None, None, None)]
    for sample_id, genome in [(1, strain), (2, strain), (2, reference), (None, strain)]:
        for start in range(0, len(genome) - 100, 8):
            read = invent.changed(
                genome[start : start + 100], start % 3 // 2, [*"ACGTN"]
            )
            read = invent.choice([mirror, str, str.lower])(read)
            rows.append(
                (
                    len(rows),
                    sample_id,
                    None,
                    None,
                    "DNA",
                    read,
                    100,
                    invent.quality(100),
                )
            )
    return rows


def _generate_fastq_feed(invent):
    rows = [(-1, None, None, None, None, None)]
    barcodes = [
        "AAAACCCC",
        "aaaaccgg",
        "AAAACCCG",
        "NAAACCCC",
        "TTTTGGGG",
        "TTTTGGGA",
        "AAAA",
        "GGGGGGGG",
        "",
        "1 BC:Z:AAAACCCC",
    ]
    for record_id in range(150):
        header = invent.rarely(
            f"t{invent.randint(0, 9)}/{invent.randint(1, 2)} BC:Z:{invent.choice(barcodes)}",
            [*EDGE_CASE_TEXTS, "/1", "/2"],
            0.2,
        )
        sequence = invent.rarely(invent.bases(12), [None, "", "ACG\U0001f9ec"])
        quality = invent.rarely(
            invent.quality(len(sequence or "")), [None, "II", " " * 11 + "\u00e9"]
        )
        called_at = invent.moment(
            [-1, 0, 600, 1_199, 1_200, 1_800, 3_599, 3_600, 90_000]
        )
        rows.append(
            (
                record_id,
                invent.choice(["a", "a", "A", None]),
                called_at,
                header,
                sequence,
                quality,
            )
        )
    return rows + rows[::7]


def _generate_parsed_records(invent):
    def generate_feature():
        terms = [
            invent.choice(["ANY", "any", "term", None]),
            invent.choice(["text", None]),
        ]
        location = invent.rarely(
            (
                invent.choice([1, 0, None]),
                invent.choice([9, None]),
                invent.choice([True, False, None]),
            ),
            [None],
        )
        return invent.rarely(
            (
                *terms,
                *terms,
                location,
                invent.choice([*"+-.?x", "", None]),
                invent.choice(["f", None]),
            ),
            [None],
        )

    plain_rows = [(-1, None, None, None, None), (-2, None, None, None, [])]
    rich_rows = [
        (-1, BASE_TIMESTAMP, *[None] * 5),
        (-2, *[None] * 5, []),
    ]
    for record_id in range(60):
        name = invent.rarely(f"n{invent.randint(0, 8)}", EDGE_CASE_TEXTS, 0.2)
        alphabet = invent.choice(
            ["DNA", "RNA", "PROTEIN", "PROTEIN-TERM", "DNA ", "dna", None]
        )
        symbols = invent.rarely(invent.residues(alphabet), [None])
        annotations = invent.rarely(
            [
                (
                    invent.choice(["description_line", "Description_Line"]),
                    invent.choice(EDGE_CASE_TEXTS),
                )
            ],
            [None, []],
        )
        plain_rows.append((record_id, name, alphabet, symbols, annotations))
        features = invent.rarely(
            [generate_feature() for _ in range(invent.randint(0, 4))], [None]
        )
        rich_rows.append(
            (
                record_id,
                invent.moment([0, 5]),
                name,
                invent.choice(EDGE_CASE_TEXTS),
                alphabet,
                symbols,
                features,
            )
        )
    return {"plain_records": plain_rows, "rich_records": rich_rows + rich_rows[::5]}


def write_tables(folder, tables):
    """Write one Parquet file per table from a mapping of table name to row tuples; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            f"{folder}/{name}.parquet",
        )


def write_edge_case_tables(folder, seed):
    rng = _DataGenerator(seed)
    sequences = _generate_sequences(rng)
    tables = {
        **_generate_deliveries(rng),
        **_generate_parsed_records(rng),
        "fastq_records": _generate_fastq_feed(rng),
        "stored_features": _generate_features(rng, sequences),
        "stored_reads": _generate_reads(rng, sequences),
        "stored_sequences": sequences,
        "sample_sheet": [
            (1, "one", "AAAACCCC", ADAPTER),
            (2, "two", "aaaaccgg", ADAPTER.lower()),
            (3, "three", None, ADAPTER[:5]),
            (4, "four", "TTTTGGGG", ""),
            (5, "five", "TTTTGGGG", None),
            (6, "six", "AA-A", None),
        ],
    }
    ancestor = rng.bases(1_500)
    tables["stored_sequences"].append(
        (9_001, "an ancestor", None, "DNA", ancestor, None, None)
    )
    tables["strain_reads"] = _generate_strain_reads(rng, ancestor)
    tables["stored_reads"] += _generate_overlapping_mates(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(folder, tables)
