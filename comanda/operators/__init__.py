"""DataFrame-to-DataFrame building blocks: cleaning, the star schema and its
key checks, joins and ranking, the business questions, sketches, graph and
statistics operators."""
