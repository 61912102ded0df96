"""Loaders for FASTQ, FASTA, GenBank and EMBL files."""
