"""DataFrame -> DataFrame steps of the refinement: cleaning, profiling,
deduplication, data-quality counts and summaries."""
