"""DataFrame operators that Spark lacks, or that would bottleneck on one task under key skew."""
