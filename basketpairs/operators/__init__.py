"""Composable DataFrame operators: baskets, pair counts, measures, graphs, sketches."""
