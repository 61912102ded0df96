"""Jobs that process reads: quality control, preprocessing, k-mer counting, assembly and mapping to the stored DNA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from strandloom.distributed.skew import salted_join
from strandloom.operators import (
    abundance,
    alignment,
    kmer_counting,
    mate_merging,
    placement,
    profiling,
    read_correction,
    read_preparation,
    read_quality,
    variants,
)
from strandloom.operators.conversions import fastq_to_reads
from strandloom.operators.sequence_sets import get_latest_versions, filter_dna
from strandloom.operators.unitigs import assemble_unitigs
from strandloom.plans.warehouse import load
from strandloom.sinks.vcf import write_vcf
from strandloom.storage.scratch import materialize, save, new_scratch_path
from strandloom.validation import Stringency


def _load_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_reads")


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_dna(load(spark, data_dir, "stored_sequences"))


def sample_read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yield, read length, GC content and base quality per sample."""
    sample_names_df = load(spark, data_dir, "sample_sheet").select(
        "sample_id", "sample_name"
    )
    return sample_names_df.join(
        read_quality.summarize_samples(_load_reads(spark, data_dir)),
        "sample_id",
        "right",
    )


def quality_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base quality by read position for each sample."""
    return read_quality.compute_quality_by_position(_load_reads(spark, data_dir))


def read_duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's read sequences by duplication level to measure amplification bias."""
    return read_quality.compute_duplication_levels(_load_reads(spark, data_dir))


def overrepresented_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences that make up at least 0.1% of reads, which indicate adapter dimers and other artefacts."""
    return read_quality.find_overrepresented_sequences(_load_reads(spark, data_dir))


def trim_reads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Trim adapters and low-quality tails, and write the reads that meet the minimum length to a table."""
    trimmed_df = read_preparation.trim(
        _load_reads(spark, data_dir), load(spark, data_dir, "sample_sheet")
    )
    saved_df = save(trimmed_df, root or new_scratch_path(spark, "trimmed-reads"))
    return saved_df.select(
        "read_id", "name", "sequence", "length", "quality_scores", "adapter_found"
    )


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the two mates of paired-end reads, and flag orphans and ambiguous names."""
    return read_preparation.pair_mates(_load_reads(spark, data_dir))


def merge_mates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge overlapping mates into full fragments, resolving mismatches by base quality, and write them as reads."""
    saved_df = save(
        mate_merging.merge_mates(_load_reads(spark, data_dir)),
        root or new_scratch_path(spark, "merged-reads"),
    )
    id_cols = ["first_read_id", "second_read_id", "sample_id"]
    return saved_df.select(
        *id_cols, "sequence", "quality_scores", "length", "overlap", "mismatches"
    )


def correct_reads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Correct sequencing errors using 21-mers supported by other reads, and write the corrected reads to a table."""
    corrected_df = read_correction.correct_reads(_load_reads(spark, data_dir))
    saved_df = save(corrected_df, root or new_scratch_path(spark, "corrected-reads"))
    return saved_df.select("read_id", "sequence", "n_suspect", "n_corrected")


def demultiplex_reads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign the pooled FASTQ records to samples by barcode, and write them as reads partitioned by sample."""
    root = root or new_scratch_path(spark, "reads-by-sample")
    records_df = load(spark, data_dir, "fastq_records").drop("instrument", "called_at")
    assigned_df = read_preparation.demultiplex(
        records_df, load(spark, data_dir, "sample_sheet")
    )
    assigned_df = assigned_df.withColumn(
        "sample", coalesce(col("sample_id").cast("string"), lit("unassigned"))
    )
    # A single range shuffle co-locates duplicate records, coalesces small samples and splits large ones.
    reads_df = fastq_to_reads(
        assigned_df.repartitionByRange("sample", "record_id").distinct(),
        Stringency.LENIENT,
    )
    reads_df.write.partitionBy("sample").parquet(root)
    saved_df = spark.read.schema(reads_df.schema).parquet(root)
    return saved_df.select("record_id", "barcode", "sample_id", "mismatches", "status")


def kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct 21-mers at each multiplicity across all reads."""
    return kmer_counting.kmer_spectrum(_load_reads(spark, data_dir))


def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 21-mers per sample as a measure of sequence complexity."""
    return kmer_counting.distinct_kmers(_load_reads(spark, data_dir))


def read_unitigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all reads into unitigs, the non-branching paths of their 31-mer de Bruijn graph."""
    return assemble_unitigs(_load_reads(spark, data_dir))


def read_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best ungapped alignment of each read to the stored DNA, allowing at most two mismatches."""
    return placement.place_reads(
        _load_reads(spark, data_dir), _load_targets(spark, data_dir)
    )


def read_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the breadth and depth of coverage of each stored DNA sequence from uniquely mapped reads."""
    return placement.read_depth(
        _load_reads(spark, data_dir), _load_targets(spark, data_dir)
    )


def gene_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uniquely mapped reads that overlap each gene, per sample."""
    sequences_df = load(spark, data_dir, "stored_sequences")
    features_df = load(spark, data_dir, "stored_features")
    return placement.count_reads_per_gene(
        _load_reads(spark, data_dir), sequences_df, features_df
    )


def read_gapped_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align short and long reads to the stored DNA with gaps and clipping, returning CIGAR and mapping quality."""
    return alignment.align_reads(
        _load_reads(spark, data_dir), _load_targets(spark, data_dir)
    )


def sequence_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the read count of each stored DNA sequence, allocating multi-mapping reads among their matches."""
    return abundance.estimate_abundance(
        _load_reads(spark, data_dir), _load_targets(spark, data_dir)
    )


def sample_taxon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sample's reads per taxon, using 31-mers unique to one labelled taxon."""
    return profiling.compute_taxon_profile(
        _load_reads(spark, data_dir), _load_targets(spark, data_dir)
    )


def variant_calls(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Call variants in each sample's strains against the latest stored DNA, and write them as VCF by sample."""
    latest_dna_df = filter_dna(
        get_latest_versions(load(spark, data_dir, "stored_sequences"))
    )
    targets_df = materialize(
        latest_dna_df.select("sequence_id", "name", "sequence"), "current-targets"
    )
    calls_df = variants.call_variants(load(spark, data_dir, "strain_reads"), targets_df)
    calls_df = materialize(calls_df, "variants")
    write_vcf(
        salted_join(calls_df, targets_df.drop("sequence"), ["sequence_id"]),
        root or new_scratch_path(spark, "vcf-export"),
    )
    return calls_df
