"""Load, validate, convert and analyse biological sequence data with PySpark."""

import sys

from pyspark import cloudpickle

from strandloom.operators.conversions import (
    fastq_to_reads,
    normalize_alphabet,
    plain_to_sequences,
    reads_to_fastq,
    resolve_alphabet,
    rich_to_features,
    rich_to_sequences,
    sequences_to_plain,
)
from strandloom.session import build_session
from strandloom.sinks.fasta import write_fasta
from strandloom.sinks.fastq import write_fastq
from strandloom.sinks.gff3 import write_gff3
from strandloom.sources.fasta import read_fasta
from strandloom.sources.fastq import read_fastq
from strandloom.sources.flatfile import (
    read_embl,
    read_embl_features,
    read_genbank,
    read_genbank_features,
)
from strandloom.sources.records import OnMalformed
from strandloom.validation import Report, Stringency

__all__ = [
    "OnMalformed",
    "Report",
    "Stringency",
    "build_session",
    "fastq_to_reads",
    "normalize_alphabet",
    "plain_to_sequences",
    "read_embl",
    "read_embl_features",
    "read_fasta",
    "read_fastq",
    "read_genbank",
    "read_genbank_features",
    "reads_to_fastq",
    "resolve_alphabet",
    "rich_to_features",
    "rich_to_sequences",
    "sequences_to_plain",
    "write_fasta",
    "write_fastq",
    "write_gff3",
]

# Serialize the numpy kernels with their tasks, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
