"""Command-line interface to audit sequence files, load them into tables, export tables and run the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

import strandloom
from strandloom.functions.alphabets import ALPHABETS
from strandloom.plans.catalog import discover_jobs
from strandloom.sources.fasta import fasta_files
from strandloom.sources.fastq import fastq_files
from strandloom.sources.flatfile import EMBL, GENBANK, flat_files
from strandloom.sources.scan import scan_text

# Maps each input format to its loader and format-specific options.
LOADERS = {
    "fastq": (strandloom.read_fastq, {}),
    "wrapped-fastq": (strandloom.read_fastq, {"wrapped": True}),
    "fasta": (strandloom.read_fasta, {}),
    "rich-fasta": (strandloom.read_fasta, {"header": "rich"}),
    "genbank": (strandloom.read_genbank, {}),
    "embl": (strandloom.read_embl, {}),
    "genbank-features": (strandloom.read_genbank_features, {}),
    "embl-features": (strandloom.read_embl_features, {}),
}
WRITERS = {
    "fastq": strandloom.write_fastq,
    "fasta": strandloom.write_fasta,
    "gff3": strandloom.write_gff3,
}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _load(args: argparse.Namespace) -> None:
    loader, format_options = LOADERS[args.kind]
    report = strandloom.Report()
    options = {
        "on_malformed": args.on_malformed,
        "with_position": args.with_position,
        "report": report,
        **format_options,
    }
    if loader is not strandloom.read_fastq:
        options["alphabet"] = args.alphabet
    if args.kind.endswith("-features"):
        options["stringency"] = args.stringency
    _write_or_show(
        loader(strandloom.build_session(args.master), args.paths, **options),
        args.output,
    )
    report.warn()


def _audit(args: argparse.Namespace) -> None:
    spark = strandloom.build_session(args.master)
    if args.kind == "fastq":
        files = fastq_files(spark, args.paths)
    elif args.kind == "fasta":
        files = fasta_files(spark, args.paths, args.alphabet)
    else:
        dialect = GENBANK if args.kind == "genbank" else EMBL
        files = flat_files(
            scan_text(spark, args.paths, dialect.marker), dialect, args.alphabet
        )
    _write_or_show(files.audit(), args.output)


def _export(args: argparse.Namespace) -> None:
    report = strandloom.Report()
    df = strandloom.build_session(args.master).read.parquet(args.table)
    WRITERS[args.kind](
        df, args.output, args.stringency, compression=args.compression, report=report
    )
    report.warn()


def _run(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} keeps no files or tables, so it takes no --root")
    options = {"root": args.root} if args.root else {}
    _write_or_show(
        job(strandloom.build_session(args.master), args.data_dir, **options),
        args.output,
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strandloom", description=strandloom.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load_parser = subparsers.add_parser("load", help="load sequence files")
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("kind", choices=LOADERS)
    load_parser.add_argument(
        "--on-malformed",
        choices=[policy.value for policy in strandloom.OnMalformed],
        default="fail",
    )
    load_parser.add_argument(
        "--with-position",
        action="store_true",
        help="add the file and index of each record",
    )

    audit_parser = subparsers.add_parser(
        "audit",
        help="count the sound and the malformed records of each file, in one pass",
    )
    audit_parser.set_defaults(command=_audit)
    audit_parser.add_argument("kind", choices=["fastq", "fasta", "genbank", "embl"])
    for subparser in (load_parser, audit_parser):
        subparser.add_argument("paths", nargs="+", help="files, folders or globs")
        subparser.add_argument("--alphabet", choices=ALPHABETS, default="DNA")

    export_parser = subparsers.add_parser(
        "export", help="write a Parquet table as sequence files"
    )
    export_parser.set_defaults(command=_export)
    export_parser.add_argument("kind", choices=WRITERS)
    export_parser.add_argument("table")
    export_parser.add_argument("output", help="a new folder")
    export_parser.add_argument(
        "--compression", default="none", help="none, gzip, bzip2 or zstd"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a data folder"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--root", help="the folder for the files or tables that the job keeps"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    for subparser in (load_parser, export_parser):
        subparser.add_argument(
            "--stringency",
            choices=[level.value for level in strandloom.Stringency],
            default="STRICT",
        )
    for subparser in (load_parser, audit_parser, run_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default some rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(strandloom.__name__).setLevel(logging.INFO)
    args.command(args)
