"""Jobs over DataFrames: normalisers, controls, enrichment, history, marts, scores."""
