"""DataFrame-to-DataFrame transforms: the quote, catalog, pair and page operators."""
