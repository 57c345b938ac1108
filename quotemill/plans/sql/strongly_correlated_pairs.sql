SELECT * FROM symbol_correlations WHERE correlation >= 0.7
