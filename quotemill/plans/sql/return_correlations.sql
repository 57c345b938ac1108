SELECT * FROM symbol_correlations
