"""Tests for the file loaders on hand-written inputs. All records, including the malformed ones, are synthetic."""

import bz2
import gzip
import random
import re
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

import strandloom
from strandloom import schemas
from strandloom.sources import scan, wrapped_fastq
from strandloom.sources.fasta import fasta_files
from strandloom.sources.fastq import fastq_files, scan_fastq
from strandloom.storage.scratch import materialize
from tests.support import formats
from tests.support.compare import assert_rows_equal, physical_plan

FASTQ = "@r1 lane 7\nACGN\n+\n@III\n@r2\nac\n+r2\n+!\n"
READS = [
    ("r1", "r1 lane 7", "DNA", "ACGN", 4, "@III"),
    ("r2", "r2", "DNA", "ac", 2, "+!"),
]

FASTA = ">s1 a>b\nACGT\nnn\n>gb|X00001.1|DEMO\nGG\n"

GENBANK = """\
LOCUS       DEMO1                     20 bp    DNA     linear   SYN 01-JAN-2020
DEFINITION  Invented record
            on two lines.
ACCESSION   X00001
FEATURES             Location/Qualifiers
     source          1..20
                     /note="see http://example.org/9"
     gene            complement(<3..>12)
     CDS             join(2..7,
                     13..18)
ORIGIN
        1 acgtacgtac ggttaaccgg
//
"""

EMBL = """\
ID   DEMO1; SV 1; linear; genomic DNA; STD; SYN; 20 BP.
AC   X00001;
DE   Invented record
DE   on two lines.
FH   Key             Location/Qualifiers
FT   source          1..20
FT                   /note="see http://example.org/9"
FT   gene            complement(<3..>12)
FT   CDS             join(2..7,
FT                   13..18)
SQ   Sequence 20 BP; 5 A; 5 C; 6 G; 4 T; 0 other;
     acgtacgtac ggttaaccgg                                                    20
//
"""

FLAT_FILES = {
    "GenBank": (GENBANK, strandloom.read_genbank, strandloom.read_genbank_features),
    "EMBL": (EMBL, strandloom.read_embl, strandloom.read_embl_features),
}
CODECS = {
    "": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes each keyword argument to a file of that name and returns the directory."""

    def write(**contents):
        for name, text in contents.items():
            (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path)

    return write


@pytest.fixture
def variants(tmp_path):
    """Return a function that writes a text with every codec as LF, CRLF and no final newline, and returns the directory."""

    def write(text):
        for i, variant in enumerate([text, text.replace("\n", "\r\n"), text[:-1]]):
            for extension, compress in CODECS.items():
                (tmp_path / f"copy {i}{extension}").write_bytes(
                    compress(variant.encode())
                )
        return str(tmp_path)

    return write


def test_read_fastq(spark, variants):
    reads = strandloom.read_fastq(spark, variants(FASTQ))
    assert reads.schema.simpleString() == schemas.READS_SCHEMA.simpleString()
    assert_rows_equal(reads, READS * 12)


def test_read_wrapped_fastq(spark, variants):
    path = variants("@r1 lane 7\nAC\nGN\n+\n@\nIII\n@r2\na\nc\n+r2\n+\n!\n")
    assert_rows_equal(strandloom.read_fastq(spark, path, wrapped=True), READS * 12)


def test_read_fasta_with_plain_and_rich_headers(spark, variants):
    path = variants(FASTA)
    pipe_header = "gb|X00001.1|DEMO"
    plain_df = strandloom.read_fasta(spark, path, "DNA")
    assert plain_df.schema.simpleString() == schemas.SEQUENCES_SCHEMA.simpleString()
    assert_rows_equal(
        plain_df,
        [
            ("s1", "s1 a>b", "DNA", "acgtnn", 6),
            (pipe_header, pipe_header, "DNA", "gg", 2),
        ]
        * 12,
    )
    rich_df = strandloom.read_fasta(spark, path, "PROTEIN", header="rich")
    assert_rows_equal(
        rich_df,
        [("s1", "a>b", "PROTEIN", "ACGTNN", 6), ("DEMO", None, "PROTEIN", "GG", 2)]
        * 12,
    )


@pytest.mark.parametrize("source", FLAT_FILES)
def test_read_flat_file_sequences_and_features(spark, variants, source):
    text, read_sequences, read_features = FLAT_FILES[source]
    path, report = variants(text), strandloom.Report()
    assert_rows_equal(
        read_sequences(spark, path, "RNA"),
        [("DEMO1", "Invented record on two lines.", "RNA", "acguacguacgguuaaccgg", 20)]
        * 12,
    )

    features = read_features(spark, path, "DNA", stringency="LENIENT", report=report)
    assert features.schema.simpleString() == schemas.FEATURES.simpleString()
    spans = [
        ("source", 0, 20, "FORWARD"),
        ("gene", 2, 12, "REVERSE"),
        ("CDS", 1, 18, "FORWARD"),
    ]
    assert_rows_equal(features, [("DEMO1", source, *span, None) for span in spans] * 12)
    assert report.counts() == {f"{source} location violations": 12}
    with pytest.raises(PySparkException, match="feature 2 of DEMO1 is not contiguous"):
        read_features(spark, path, "DNA").count()


def test_strict_mode_accepts_fuzzy_and_complement_locations(spark, folder):
    expected = {
        "1..5028": (0, 5028, "FORWARD"),
        "<1..>206": (0, 206, "FORWARD"),
        "<1..206": (0, 206, "FORWARD"),
        "<687..>3158": (686, 3158, "FORWARD"),
        "complement(<3300..>4037)": (3299, 4037, "REVERSE"),
        "42": (41, 42, "FORWARD"),
        "7^8": (6, 8, "FORWARD"),
        "X00001.1:5..9": (4, 9, "FORWARD"),
    }
    feature_table = "".join(
        f"     gene            {location}\n" for location in expected
    )
    features = strandloom.read_genbank_features(
        spark,
        folder(a=f"LOCUS X\nFEATURES\n{feature_table}//\n"),
        "DNA",
        with_position=True,
    )
    assert_rows_equal(
        features.select("feature_index", "start", "end", "strand"),
        [(n, *span) for n, span in enumerate(expected.values())],
    )


def test_strict_mode_ignores_features_of_records_dropped_by_policy(spark, folder):
    path = folder(
        a="LOCUS A\nFEATURES\n     gene            1..2\n//\nLOCUS\n//\n" + GENBANK
    )
    assert (
        strandloom.read_genbank_features(
            spark, path, "DNA", on_malformed="truncate"
        ).count()
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [scan.MAX_BROADCAST_BYTES, 0])
def test_malformed_record_policies_apply_per_file(
    spark, folder, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(scan, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    path = folder(damaged=">a\nac\n>b\nxx\n>c\ngt\n", clean=">d\na\n>e\nc\n>f\ng\n")
    for policy, names in {"skip": "acdef", "truncate": "adef", "refuse": "def"}.items():
        assert_rows_equal(
            strandloom.read_fasta(spark, path, "DNA", on_malformed=policy).select(
                "name"
            ),
            names,
        )
    with pytest.raises(
        PySparkException, match="malformed record 1 of .*damaged: illegal residue"
    ):
        strandloom.read_fasta(spark, path, "DNA", with_position=True).count()
    with pytest.raises(
        PySparkException, match="piece 1 after byte 0 of .*damaged: illegal residue"
    ):
        strandloom.read_fasta(spark, path, "DNA").count()


@pytest.mark.parametrize("policy", ["skip", "truncate"])
def test_alphabet_can_vary_by_source_file(spark, folder, policy):
    path = folder(DNA=">a\nT\n>b\nU\n", RNA=">c\nU\n>d\nT\n")
    df = strandloom.read_fasta(
        spark, path, substring_index("source_file", "/", -1), on_malformed=policy
    )
    assert_rows_equal(df.select("name", "alphabet"), [("a", "DNA"), ("c", "RNA")])


def test_every_fastq_line_is_loaded_or_quarantined(spark, folder):
    errors = {
        "r\nAC\n+\nII": "header does not start with @",
        "@r\nAC\n+other\nII": "no + line that matches the header",
        "@r\nAC\n+\nI": "residues and qualities differ in length",
        "@r\nAC\n+\nI ": "quality outside ASCII 33 to 126",
        "@r\n": "file ends inside the record",
    }
    records = scan_fastq(spark, folder(a=FASTQ + "\n".join(errors) + "\n")).stored()
    report = strandloom.Report()
    assert_rows_equal(
        records.malformed().drop("source_file"),
        [(n, *entry) for n, entry in enumerate(errors.items(), 2)],
    )
    assert_rows_equal(
        records.damaged_files().drop("source_file"),
        [(2, "header does not start with @")],
    )
    assert_rows_equal(
        records.keep("skip", report).select(*schemas.READS_SCHEMA.names), READS
    )
    assert report.counts() == {"malformed records skipped": 5}


def test_empty_files_return_no_rows(spark, folder):
    path = folder(empty="")
    assert (
        strandloom.read_fastq(spark, path).count()
        == strandloom.read_fastq(spark, path, wrapped=True).count()
        == 0
    )
    assert (
        strandloom.read_fasta(spark, path, "DNA").count()
        == strandloom.read_embl(spark, path, "DNA").count()
        == 0
    )


def test_invalid_arguments_fail_fast(spark, folder):
    path = folder(a=FASTA)
    for options in (
        {"alphabet": "dna"},
        {"alphabet": "DNA", "header": "x"},
        {"alphabet": "DNA", "on_malformed": "x"},
    ):
        with pytest.raises(ValueError):
            strandloom.read_fasta(spark, path, **options)


@pytest.mark.parametrize("split_bytes", [29, 173])
def test_rows_and_positions_are_independent_of_split_size(
    spark, folder, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    cases = {
        "fastq": (FASTQ * 30, strandloom.read_fastq, ()),
        "fasta": (
            "a banner\n\n" + (FASTA + ">\n>>\n\n") * 30,
            strandloom.read_fasta,
            ("DNA",),
        ),
        "genbank": ((GENBANK + "LOCU\nL\n\n") * 30, strandloom.read_genbank, ("DNA",)),
        "embl": ("I\n" + EMBL * 30, strandloom.read_embl, ("DNA",)),
    }
    for name, (text, read, alphabet) in cases.items():
        path, records = f"{folder(**{name: text})}/{name}", getattr(formats, name)(
            text.splitlines(), "DNA"
        )
        df = read(spark, path, *alphabet, with_position=True).drop("source_file")
        assert_rows_equal(df, [(n, *record.fields) for n, record in enumerate(records)])
        assert_rows_equal(
            read(spark, path, *alphabet), [record.fields for record in records]
        )


def test_wrapped_quality_lines_are_not_parsed_as_records(spark, folder, monkeypatch):
    monkeypatch.setattr(wrapped_fastq, "BLOCK_LINES", 8)
    record_like_quality = "@x\nAC\n+\nII\n" * 5
    text = (
        FASTQ
        + "@long\n"
        + "A" * len(record_like_quality.replace("\n", ""))
        + "\n+\n"
        + record_like_quality
        + FASTQ
    )
    reads = strandloom.read_fastq(
        spark, folder(a=text), wrapped=True, with_position=True
    )
    assert_rows_equal(
        reads.select("record_index", "name"),
        enumerate(["r1", "r2", "long", "r1", "r2"]),
    )


def test_volumes_are_read_as_one_file(spark, folder):
    lines = (FASTQ * 2).splitlines(keepends=True)
    path = folder(
        v9="".join(lines[:3]), v10="".join(lines[3:10]), v11="".join(lines[10:])
    )
    reads = strandloom.read_fastq(spark, path, volumes=True, with_position=True)
    assert_rows_equal(
        reads.drop("source_file"), [(n, *read) for n, read in enumerate(READS * 2)]
    )


def test_loads_chromosome_with_many_features(spark, folder):
    bases = "".join(random.Random(0).choices("acgt", k=60))
    feature_table = "".join(
        f"     gene            {n}..{n + 9}\n{' ' * 21}/note=\"made up\"\n"
        for n in range(1, 20_001)
    )
    path = folder(
        big="LOCUS BIG\nFEATURES\n"
        + feature_table
        + "ORIGIN\n"
        + f"        1 {bases}\n" * 40_000
        + "//\n"
    )
    assert_rows_equal(
        strandloom.read_genbank(spark, path, "DNA").select("sequence"),
        [(bases * 40_000,)],
    )
    assert_rows_equal(
        strandloom.read_genbank_features(spark, path, "DNA").agg(
            count("*"), F.max("end")
        ),
        [(20_000, 20_009)],
    )


def test_record_loaders_avoid_python_udfs_and_shuffle_only_indexes(
    spark, folder, capsys
):
    path = folder(a=GENBANK)
    for read in (
        strandloom.read_fasta,
        strandloom.read_genbank,
        strandloom.read_embl_features,
    ):
        read(spark, path, "DNA", on_malformed="truncate", with_position=True).explain(
            "formatted"
        )
        plan = capsys.readouterr().out
        assert "Python" not in plan and "SortMergeJoin" not in plan
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
        assert shuffle_inputs and not re.search(
            "value|text|sequence|feature", " ".join(shuffle_inputs)
        )


@pytest.mark.parametrize(
    ("text", "read"),
    [
        (FASTA, strandloom.read_fasta),
        (FASTA, partial(strandloom.read_fasta, header="rich")),
        (GENBANK, strandloom.read_genbank),
        (EMBL, strandloom.read_embl),
        (GENBANK.replace(",", ".."), strandloom.read_genbank_features),
        (EMBL.replace(",", ".."), strandloom.read_embl_features),
    ],
    ids=["fasta", "rich fasta", "genbank", "embl", "genbank features", "embl features"],
)
def test_default_load_is_single_pass_and_jvm_only(spark, folder, text, read):
    path = folder(a="a banner\n" + text * 200, b=text)
    plan = physical_plan(read(spark, path, "DNA"))
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|Pandas|Exchange|Join", plan
    )
    assert measure_bytes_read(
        spark, partial(read, spark, path, "DNA")
    ) == measure_bytes_read(spark, lambda: spark.read.text(path))


def test_small_files_share_partitions_and_skip_each_preamble(spark, folder, configure):
    configure("spark.sql.files.openCostInBytes", 500)
    configure("spark.sql.files.minPartitionNum", 3)
    # Without file positions, the preamble looks like a record and the second record looks like the first in its file.
    contents = {
        f"small{n}": "banner\nAC\n" * (n % 2) + f">s{n}\nAC\n>>t{n}\nGT\n"
        for n in range(40)
    }
    contents["large"] = "banner\nAC\n" + ">>u\nACGT\n" * 300
    path = folder(**contents)
    records_per_file = [
        formats.fasta(text.splitlines(), "DNA") for text in contents.values()
    ]
    df = strandloom.read_fasta(spark, path, "DNA")
    assert df.sparkSession is spark and df.rdd.getNumPartitions() <= 7
    for repartitioned_df in (df, df.coalesce(1), df.limit(0).union(df).repartition(2)):
        assert_rows_equal(
            repartitioned_df,
            [record.fields for records in records_per_file for record in records],
        )
    indexed_df = strandloom.read_fasta(spark, path, "DNA", with_position=True).drop(
        "source_file"
    )
    assert_rows_equal(
        indexed_df,
        [
            (n, *record.fields)
            for records in records_per_file
            for n, record in enumerate(records)
        ],
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "500"


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(7, 10_000), (61, 5), (100_000, 2)]
)
def test_first_pass_detects_all_malformed_fastq_records(
    spark, folder, configure, split_bytes, batch_rows
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng, contents = random.Random(split_bytes), {}
    for i in range(14):
        lines = (FASTQ * 3).splitlines()
        for _ in range(i % 3):
            pos = rng.randrange(len(lines))
            lines[pos : pos + 1] = rng.choice(
                [[], [""], ["@é"], ["+x"], ["I I"], [lines[pos] + "é"]]
            )
        contents[f"file{i}"] = "\n".join(lines) + "\n"
    files = fastq_files(spark, folder(**contents)).indexed()
    file_name_col = substring_index("source_file", "/", -1)
    reads = {
        file: formats.fastq(text.splitlines(), "DNA") for file, text in contents.items()
    }
    malformed = {
        file: [n for n, read in enumerate(file_reads) if not read.sound]
        for file, file_reads in reads.items()
    }

    counts = [
        (
            file,
            len(reads[file]),
            len(malformed[file]),
            min(malformed[file], default=None),
        )
        for file in reads
    ]
    assert_rows_equal(
        files.audit().select(
            file_name_col, "n_records", "n_malformed", "first_malformed"
        ),
        counts,
    )
    assert_rows_equal(files.damaged_files(), files.records().damaged_files().collect())
    valid_rows = [
        (file, n, *read.fields)
        for file in reads
        for n, read in enumerate(reads[file][: min([*malformed[file], 99])])
    ]
    for policy, expected in {
        "truncate": valid_rows,
        "refuse": [row for row in valid_rows if not malformed[row[0]]],
    }.items():
        assert_rows_equal(
            files.keep(policy).withColumn("source_file", file_name_col), expected
        )


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_unsplit_fastq_files_are_grouped_without_shuffle(
    spark, folder, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    reads = strandloom.read_fastq(spark, folder(a=FASTQ * 5, b=FASTQ))
    assert sorted(map(tuple, reads.collect())) == sorted(READS * 6)
    assert "SortAggregate" not in physical_plan(reads).partition("Initial Plan")[0]


def test_fastq_loads_when_index_is_too_large_to_broadcast(
    spark, folder, monkeypatch, configure
):
    monkeypatch.setattr(scan, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.files.maxPartitionBytes", 29)
    assert_rows_equal(strandloom.read_fastq(spark, folder(a=FASTQ * 5)), READS * 5)


def test_splits_are_stable_between_passes(spark, folder, configure):
    records = scan.scan_text(spark, folder(a=FASTA * 20), ">")
    index = materialize(records.index(), "index")
    configure("spark.sql.files.maxPartitionBytes", 100)
    assert_rows_equal(
        records.numbered(index).select("index"), [(n,) for n in range(40)]
    )


def test_load_fails_when_records_are_added_between_passes(spark, folder):
    records = scan.scan_text(spark, folder(a=FASTA * 20), ">")
    index = materialize(records.index(), "index")
    folder(a=FASTA.replace("nn", ">x") * 20)
    with pytest.raises(PySparkException, match="changed while it was read"):
        records.numbered(index).count()


def measure_bytes_read(spark, load):
    """Return the bytes Hadoop reads from local files while loading a DataFrame and evaluating all its columns."""

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    load().write.format("noop").mode("append").save()
    return get_total_bytes_read() - bytes_before


@pytest.mark.parametrize(
    ("text", "read", "alphabet", "passes"),
    [
        (FASTA, strandloom.read_fasta, ["DNA"], [1, 1, 2, 2, 2]),
        (GENBANK, strandloom.read_genbank, ["DNA"], [1, 1, 2, 2, 2]),
        (EMBL, strandloom.read_embl, ["DNA"], [1, 1, 2, 2, 2]),
        (FASTQ, strandloom.read_fastq, [], [2, 2, 2, 2, 2]),
    ],
    ids=["fasta", "genbank", "embl", "fastq"],
)
def test_number_of_passes_over_split_file(
    spark, folder, configure, text, read, alphabet, passes
):
    configure("spark.sql.files.maxPartitionBytes", 100_003)
    path = folder(a=text * (300_000 // len(text)))
    scan_bytes = measure_bytes_read(spark, lambda: spark.read.text(path))
    options = [
        *({"on_malformed": policy} for policy in strandloom.OnMalformed),
        {"with_position": True},
    ]
    assert [
        round(
            measure_bytes_read(spark, partial(read, spark, path, *alphabet, **kwargs))
            / scan_bytes
        )
        for kwargs in options
    ] == passes


@pytest.mark.parametrize(
    ("text", "read", "alphabet"),
    [(FASTQ, strandloom.read_fastq, []), (FASTA, strandloom.read_fasta, ["DNA"])],
    ids=["fastq", "fasta"],
)
def test_gzip_files_of_any_size_are_indexed_in_one_pass(
    spark, tmp_path, configure, text, read, alphabet
):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    for name in "ab":
        (tmp_path / f"{name}.gz").write_bytes(
            gzip.compress(text.encode() * 500, compresslevel=0)
        )
    scan_bytes = measure_bytes_read(spark, lambda: spark.read.text(str(tmp_path)))
    for policy in ("fail", "skip"):
        load = partial(
            read,
            spark,
            str(tmp_path),
            *alphabet,
            on_malformed=policy,
            with_position=True,
        )
        assert measure_bytes_read(spark, load) == scan_bytes and not re.search(
            "Exchange|Join", physical_plan(load())
        )
    assert_rows_equal(load().select("record_index"), [(n,) for n in range(1_000)] * 2)


@pytest.mark.parametrize(
    ("name", "text", "alphabet"),
    [("fastq", FASTQ, []), ("fasta", FASTA, ["DNA"])],
    ids=["fastq", "fasta"],
)
def test_only_split_files_in_mixed_input_are_read_twice(
    spark, tmp_path, configure, name, text, alphabet
):
    configure("spark.sql.files.maxPartitionBytes", 100 * len(text))
    copies = {
        "whole.gz": 2_000,
        "whole.zst": 2_000,
        "whole-just": 100,
        "whole-empty": 0,
        "cut-just": 101,
        "cut": 250,
    }
    copies |= {f"whole-{n}": n for n in range(1, 12)}
    for file, n_copies in copies.items():
        compress = {**CODECS, ".gz": partial(gzip.compress, compresslevel=0)}[
            (tmp_path / file).suffix
        ]
        (tmp_path / file).write_bytes(compress(text.encode() * n_copies))
    unsplit_scan_bytes, split_scan_bytes = (
        measure_bytes_read(spark, partial(spark.read.text, f"{tmp_path}/{prefix}*"))
        for prefix in ("whole", "cut")
    )
    read = partial(getattr(strandloom, f"read_{name}"), spark, with_position=True)
    split_load_bytes = measure_bytes_read(
        spark, partial(read, f"{tmp_path}/cut*", *alphabet)
    )
    assert (
        round(split_load_bytes / split_scan_bytes) == 2
        and measure_bytes_read(spark, partial(read, str(tmp_path), *alphabet))
        == unsplit_scan_bytes + split_load_bytes
    )

    records_by_file = {
        file: getattr(formats, name)((text * n).splitlines(), "DNA")
        for file, n in copies.items()
    }
    df = read(str(tmp_path), *alphabet).withColumn(
        "source_file", substring_index("source_file", "/", -1)
    )
    assert_rows_equal(
        df,
        [
            (file, n, *record.fields)
            for file, records in records_by_file.items()
            for n, record in enumerate(records)
        ],
    )


def test_large_bzip2_file_mixed_with_gzip_is_indexed_across_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    rng = random.Random(0)
    text = "".join(
        f"@r{n}\n{''.join(rng.choices('ACGT', k=90))}\n+\n{'@I+' * 30}\n"
        for n in range(3_000)
    )
    (tmp_path / "a.bz2").write_bytes(bz2.compress(text.encode(), compresslevel=1))
    (tmp_path / "b.gz").write_bytes(gzip.compress(text.encode()))
    unsplit_scan, split_scan = scan.scan_text(spark, str(tmp_path)).parts()
    assert unsplit_scan.index().count() == 1 < split_scan.index().count()
    reads = strandloom.read_fastq(spark, str(tmp_path), with_position=True)
    assert_rows_equal(
        reads.select("record_index", "name"), [(n, f"r{n}") for n in range(3_000)] * 2
    )


def test_whole_files_is_false_for_split_or_multi_volume_input(spark, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", 2 * len(FASTQ))
    # The empty file has no splits and the long one has two, so the split count equals the file count.
    path = folder(empty="", short=FASTQ * 2, long=FASTQ * 3)
    assert scan.scan_text(spark, [f"{path}/empty", f"{path}/short"]).whole_files
    assert scan.scan_text(spark, f"{path}/short", volumes=True).whole_files
    assert not scan.scan_text(spark, path).whole_files
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    assert (
        scan.scan_text(spark, path).whole_files
        and not scan.scan_text(spark, path, volumes=True).whole_files
    )


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(100_000, 1), (100_000, 7), (29, 3)]
)
def test_salvage_of_truncated_files_is_independent_of_splits(
    spark, folder, configure, split_bytes, batch_rows
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    lines = (FASTQ * 2).splitlines()
    sizes = range(1, 12)
    files = fastq_files(
        spark,
        folder(**{f"cut{size}": "\n".join(lines[:size]) + "\n" for size in sizes}),
    )
    assert files.scan.whole_files == (split_bytes > 29)
    reads, malformed = files.salvage(report := strandloom.Report())
    n_lines = substring_index("source_file", "cut", -1).cast("int")
    expected_reads = [(size, n, *READS[n]) for size in sizes for n in range(size // 4)]
    expected_malformed = [
        (size, size // 4, "\n".join(lines[size // 4 * 4 : size]))
        for size in sizes
        if size % 4
    ]
    assert_rows_equal(reads.withColumn("source_file", n_lines), expected_reads)
    assert_rows_equal(
        malformed.select(n_lines, "record_index", "raw_text"), expected_malformed
    )
    assert report.counts() == {"malformed records skipped": len(expected_malformed)}


def test_audit_is_single_pass_and_stored_index_is_reused(spark, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", 100_003)
    path = folder(fa=FASTA * 8_000, fq=FASTQ * 8_000)
    scan_bytes = {
        name: measure_bytes_read(spark, partial(spark.read.text, f"{path}/{name}"))
        for name in ("fa", "fq")
    }
    assert (
        round(
            measure_bytes_read(spark, fasta_files(spark, f"{path}/fa", "DNA").audit)
            / scan_bytes["fa"]
        )
        == 1
    )
    files = fastq_files(spark, f"{path}/fq")
    assert round(measure_bytes_read(spark, files.audit) / scan_bytes["fq"]) == 1
    files = files.indexed()
    assert files.stored_index.count() == 3 and "FileScan text" not in physical_plan(
        files.damaged_files()
    )
    assert (
        round(
            measure_bytes_read(spark, partial(files.keep, "refuse")) / scan_bytes["fq"]
        )
        == 1
    )


@pytest.mark.parametrize("policy", ["skip", "truncate"])
def test_record_markers_are_detected_despite_carriage_returns(spark, folder, policy):
    fasta_with_cr = "banner\n\r>a\nAC\n\r>b\nGG\n>c\n\r\r>d\nT\n\r>bad\nX\n>e\n"
    path = folder(fa=fasta_with_cr, gb=GENBANK.replace("LOCUS", "\rLO\rCUS") * 2)
    names = "abcde" if policy == "skip" else "abcd"
    indexed_df = strandloom.read_fasta(
        spark, f"{path}/fa", "DNA", on_malformed=policy, with_position=True
    )
    assert_rows_equal(
        indexed_df.select("record_index", "name"), zip([0, 1, 2, 3, 5], names)
    )
    assert_rows_equal(
        strandloom.read_fasta(spark, f"{path}/fa", "DNA", on_malformed=policy).select(
            "name"
        ),
        names,
    )
    assert (
        strandloom.read_genbank(spark, f"{path}/gb", "DNA", on_malformed=policy).count()
        == 2
    )


def test_byte_order_mark_is_ignored(spark, folder):
    path = folder(fa="\ufeff" + FASTA, fq="\ufeff" + FASTQ, gb="\ufeff" + GENBANK)
    assert_rows_equal(strandloom.read_fastq(spark, f"{path}/fq"), READS)
    assert strandloom.read_fasta(spark, f"{path}/fa", "DNA").count() == 2
    assert strandloom.read_genbank(spark, f"{path}/gb", "DNA").count() == 1


def test_wrapped_records_spanning_many_blocks_converge_in_few_passes(
    spark, folder, monkeypatch
):
    passes = []
    original_summaries = wrapped_fastq._summaries
    monkeypatch.setattr(wrapped_fastq, "BLOCK_LINES", 8)
    monkeypatch.setattr(
        wrapped_fastq,
        "_summaries",
        lambda blocks: passes.append(1) or original_summaries(blocks),
    )
    long_record = "@long\n" + "ACGT\n" * 400 + "+\n" + "IIII\n" * 400
    path = folder(endless="@no plus\n" + "ACGT\n" * 800, long=long_record + FASTQ)
    records = scan_fastq(spark, path, wrapped=True).stored()
    assert len(passes) <= 3
    assert_rows_equal(
        records.malformed().drop("source_file"),
        [(0, "@no plus", "file ends inside the record")],
    )
    long_read = ("long", "long", "DNA", "ACGT" * 400, 1_600, "I" * 1_600)
    assert_rows_equal(
        records.keep("refuse").select(*schemas.READS_SCHEMA.names), [long_read, *READS]
    )
