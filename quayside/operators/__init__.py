"""DataFrame operators: cleaning, grouping helpers, de-duplication,
connected components, sampling and the survival classifier."""
