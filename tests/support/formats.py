"""Sequential, line-by-line reference parsers for FASTQ, FASTA, GenBank and EMBL."""

import re
from itertools import takewhile
from string import ascii_letters
from types import SimpleNamespace

VALID_SYMBOLS = {
    "DNA": set("acgtryswkmbdhvnACGTRYSWKMBDHVN-"),
    "RNA": set("acguryswkmbdhvnACGURYSWKMBDHVN-"),
    "PROTEIN": set(ascii_letters + "*-"),
}


def normalize_case(text, alphabet):
    convert_case = str.upper if alphabet == "PROTEIN" else str.lower
    return "".join(
        convert_case(character) if character.isascii() else character
        for character in text
    )


def first_word(text):
    return re.split("[ \t]", text)[0]


def _make_read(header_line, sequence, separator_line, quality):
    header = header_line[1:]
    is_valid = (
        header_line.startswith("@")
        and separator_line in ("+", "+" + header)
        and len(sequence) == len(quality)
        and all("!" <= character <= "~" for character in quality)
    )
    fields = (header.split(" ")[0], header, "DNA", sequence, len(sequence), quality)
    return SimpleNamespace(
        sound=is_valid, fields=fields, header=header, sequence=sequence
    )


def fastq(lines, alphabet=None):
    groups = [lines[i : i + 4] for i in range(0, len(lines), 4)]
    return [
        _make_read(*group) if len(group) == 4 else SimpleNamespace(sound=False)
        for group in groups
    ]


def wrapped_fastq(lines, alphabet=None):
    records, line_iter = [], iter(lines)
    for header_line in line_iter:
        try:
            sequence = ""
            while not (line := next(line_iter)).startswith("+"):
                sequence += line
            quality = next(line_iter)
            while len(quality) < len(sequence):
                quality += next(line_iter)
        except StopIteration:
            return [*records, SimpleNamespace(sound=False)]
        records.append(_make_read(header_line, sequence, line, quality))
    return records


def _split_at_marker(lines, marker):
    groups = []
    for line in lines:
        if line.startswith(marker):
            groups.append([])
        if groups:
            groups[-1].append(line)
    return groups


def _make_sequence(name, description, alphabet, residues, **extra_attrs):
    sequence = normalize_case(residues, alphabet)
    fields = (name, description, alphabet, sequence, len(sequence))
    return SimpleNamespace(
        name=name,
        description=description,
        alphabet=alphabet,
        sequence=sequence,
        fields=fields,
        **extra_attrs,
    )


def fasta(lines, alphabet):
    records = []
    for header_line, *sequence_lines in _split_at_marker(lines, ">"):
        header = header_line[1:].strip(" \t")
        residues = re.sub("[ \t]", "", "".join(sequence_lines))
        records.append(
            _make_sequence(
                first_word(header),
                header,
                alphabet,
                residues,
                sound=set(residues) <= VALID_SYMBOLS[alphabet],
            )
        )
    return records


def rich_fasta(lines, alphabet):
    records = []
    for record in fasta(lines, alphabet):
        name, parts = record.name, record.name.split("|")
        if len(parts) == 5 and parts[0] == "gi" and re.fullmatch("[0-9]+", parts[1]):
            parts = parts[2:]
        if len(parts) == 3 and parts[0] and parts[1]:
            name = parts[2] or re.sub(r"\.[0-9]+\Z", "", parts[1])
        description = record.description[len(record.name) :].strip(" \t") or None
        records.append(
            _make_sequence(
                name, description, alphabet, record.sequence, sound=record.sound
            )
        )
    return records


def location(text):
    """Parse a feature location string into (start, end, strand)."""
    positions = [
        int(digits)
        for digits in re.findall("[0-9]+", re.sub("[A-Za-z0-9_.]*:", "", text))
    ]
    if not positions:
        return None, None, None
    operator_stack, complemented = [], []
    for segment in text.split(","):
        operator_stack += re.findall(r"([a-z]*)\(", segment)
        complemented.append("complement" in operator_stack)
        operator_stack = operator_stack[
            : max(len(operator_stack) - segment.count(")"), 0)
        ]
    strand = (
        "REVERSE"
        if all(complemented)
        else "INDEPENDENT" if any(complemented) else "FORWARD"
    )
    return min(positions) - 1, max(positions), strand


def _features(table):
    entries = []
    for line in table:
        if line[5:6].strip(" \t"):
            entries.append([])
        if entries:
            entries[-1].append(line)
    features = []
    for entry in entries:
        location_parts = takewhile(
            lambda part: not part.startswith("/"), (line[21:] for line in entry)
        )
        location_text = re.sub("[ \t]", "", "".join(location_parts))
        start, end, strand = location(location_text)
        key = entry[0][5:21].strip(" \t")
        fields = {"key": key, "start": start, "end": end, "strand": strand}
        features.append(
            SimpleNamespace(
                **fields,
                fields=tuple(fields.values()),
                n_segments=location_text.count(",") + 1,
            )
        )
    return features


def _lines_from_keyword(lines, keyword):
    return next(
        (lines[i:] for i, line in enumerate(lines) if line.startswith(keyword)), []
    )


def _extract_section(lines, keyword):
    lines = _lines_from_keyword(lines, keyword)
    return lines and [
        lines[0][len(keyword) :],
        *takewhile(lambda line: line[:1] in " \t", lines[1:]),
    ]


def _parse_flat_file(lines, alphabet, marker):
    records = []
    for group in _split_at_marker(lines, marker):
        body = list(takewhile(lambda line: not line.startswith("//"), group))
        name = first_word(body[0][len(marker) :].strip(" \t"))
        if marker == "LOCUS":
            description_lines, feature_table = (
                _extract_section(body, "DEFINITION"),
                _extract_section(body, "FEATURES")[1:],
            )
            sequence_block = _lines_from_keyword(body, "ORIGIN")
        else:
            name = name.split(";")[0]
            sequence_block = _lines_from_keyword(body, "SQ")
            description_lines = [line[2:] for line in body if line.startswith("DE")]
            feature_table = [line for line in body if line.startswith("FT")]
        residues = re.sub("[0-9 \t]", "", "".join(sequence_block[1:]))
        if alphabet == "RNA":
            residues = residues.replace("t", "u").replace("T", "U")
        description = (
            " ".join(filter(None, (line.strip(" \t") for line in description_lines)))
            or None
        )
        is_valid = (
            bool(name)
            and len(body) < len(group)
            and set(residues) <= VALID_SYMBOLS[alphabet]
        )
        records.append(
            _make_sequence(
                name,
                description,
                alphabet,
                residues,
                sound=is_valid,
                features=_features(feature_table),
            )
        )
    return records


def genbank(lines, alphabet):
    return _parse_flat_file(lines, alphabet, "LOCUS")


def embl(lines, alphabet):
    return _parse_flat_file(lines, alphabet, "ID")


PARSERS = {"FASTQ": fastq, "FASTA": fasta, "GENBANK": genbank, "EMBL": embl}


def format_fasta(header, residues):
    return "\n".join(
        [">" + header, *(residues[i : i + 60] for i in range(0, len(residues), 60))]
    )
