"""Writers for FASTQ, FASTA and GFF3 files. Each writes to a new directory and fails if the path exists."""
