"""DataFrame-to-DataFrame operators: ratings, similarity, predictors, itemsets, clustering."""
