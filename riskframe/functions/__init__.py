"""Column builders: scorecard terms, distances and text normalisation."""
